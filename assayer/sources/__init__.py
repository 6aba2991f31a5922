"""Readers for the purchase tables and the shared tables viewed as purchases."""

from assayer.sources.schemas import (
    CASES_SCHEMA,
    PAYMENTS_SCHEMA,
    PURCHASES_SCHEMA,
    SUITES_SCHEMA,
)
from assayer.sources.tables import (
    SchemaMismatch,
    events_as_purchases,
    orders_as_purchases,
    read_cases,
    read_payments,
    read_purchases,
    read_suites,
    read_table,
)

__all__ = [
    "CASES_SCHEMA",
    "PAYMENTS_SCHEMA",
    "PURCHASES_SCHEMA",
    "SUITES_SCHEMA",
    "SchemaMismatch",
    "events_as_purchases",
    "orders_as_purchases",
    "read_cases",
    "read_payments",
    "read_purchases",
    "read_suites",
    "read_table",
]
