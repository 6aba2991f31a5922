"""Column-level helpers shared by the operators."""

from assayer.functions.labels import (
    GUARD_MESSAGE,
    ONE_TO_ONE_LABEL,
    ORDER_LABEL,
    PARITY_LABEL,
    PAYMENT_ORDER_LABEL,
    PAYMENT_PARITY_LABEL,
    guard_label,
)
from assayer.functions.timestamps import (
    DAY_MS,
    HOUR_US,
    hour_start,
    json_timestamp,
    period_ms,
)

__all__ = [
    "DAY_MS",
    "GUARD_MESSAGE",
    "HOUR_US",
    "ONE_TO_ONE_LABEL",
    "ORDER_LABEL",
    "PARITY_LABEL",
    "PAYMENT_ORDER_LABEL",
    "PAYMENT_PARITY_LABEL",
    "guard_label",
    "hour_start",
    "json_timestamp",
    "period_ms",
]
