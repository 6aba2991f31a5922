"""Test inputs built in the tests.

The two named cases follow a published worked example of the stacking rule, with its
times and expected values: continuous stacking, and a lapse followed by a restart whose last expectation is one day
late (so that case must fail on that row).
"""

from __future__ import annotations

import datetime as dt

from assayer.sources.schemas import CASES_SCHEMA, PURCHASES_SCHEMA

UTC = dt.timezone.utc


def ts(text: str | None):
    if text is None:
        return None
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


USER, PRODUCT = 4200017, 23

# (transaction_id, created_at, expected) of the two worked cases.
TEST1 = [
    (70000000, "2020-11-23 09:01:00", "2020-12-23 09:01:00"),
    (70000001, "2020-11-23 09:15:00.042308", "2021-01-22 09:01:00"),
    (70000002, "2020-11-23 09:30:00.042308", "2021-02-21 09:01:00"),
    (70000003, "2020-11-23 09:45:00.042308", "2021-03-23 09:01:00"),
]
TEST2 = [
    (70000000, "2020-11-23 09:01:00", "2020-12-23 09:01:00"),
    (70000001, "2020-11-23 09:15:00.042308", "2021-01-22 09:01:00"),
    (70000002, "2021-01-23 09:30:00.042308", "2021-02-22 09:30:00.042"),
    (70000003, "2021-01-23 09:45:00.042308", "2021-03-25 09:30:00.042"),
]


def case_rows(name: str, rows):
    return [
        (name, USER, PRODUCT, None, tid, ts(created), ts(expected))
        for tid, created, expected in rows
    ]


def worked_cases(spark):
    return spark.createDataFrame(case_rows("test1", TEST1) + case_rows("test2", TEST2), CASES_SCHEMA)


def purchases_from(spark, rows):
    """Purchases from (user, product, transaction_id, created_at[, given expiry[, load_id]])."""
    full = []
    for r in rows:
        user, product, tid, created = r[:4]
        given = r[4] if len(r) > 4 else None
        load = r[5] if len(r) > 5 else 2021010100
        full.append((user, product, ts(given), tid, ts(created), load, ts("2021-01-01 00:30:00")))
    return spark.createDataFrame(full, PURCHASES_SCHEMA)
