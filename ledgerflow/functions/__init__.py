"""Column expressions shared by the operators."""

from ledgerflow.functions.money import (
    balance_integrity_ok,
    expected_balance,
    is_close,
    nan_to_null,
    round_even,
)
from ledgerflow.functions.text import (
    UNICODE_WHITESPACE,
    blank_to_unknown,
    clean_category,
    clean_code,
    strip,
)
from ledgerflow.functions.time import (
    TIMESTAMP_PATTERN,
    day_of_week,
    is_weekend,
    parse_timestamp,
)

__all__ = [
    "UNICODE_WHITESPACE",
    "TIMESTAMP_PATTERN",
    "balance_integrity_ok",
    "blank_to_unknown",
    "clean_category",
    "clean_code",
    "day_of_week",
    "expected_balance",
    "is_close",
    "is_weekend",
    "nan_to_null",
    "parse_timestamp",
    "round_even",
    "strip",
]
