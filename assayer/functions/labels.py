"""Check labels and messages as reports show them.

Report consumers match on these exact strings, trailing colon and space included.
"""

# Labels of the dataset checks on purchases, the strict key check and the
# payment variants, exactly as they appear in reports.
PARITY_LABEL = "For every (transaction_id) there is one and only one (created_at): "
ORDER_LABEL = "Transaction_ids are consecutive: "
ONE_TO_ONE_LABEL = "Every transaction_id has exactly one row and one created_at: "
PAYMENT_PARITY_LABEL = "For every (payment_id) there is one and only one (paid_at): "
PAYMENT_ORDER_LABEL = "Payment_ids are consecutive: "

# Error raised by the non-empty guard; %s is the row count.
GUARD_MESSAGE = "ERROR: row count must be > 0 but is %s"


def guard_label(table: str) -> str:
    """Report label of the non-empty guard of one table."""
    return f"Row count of {table} is above 0: "
