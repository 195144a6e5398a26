"""Scalar column helpers built from Spark SQL expressions."""

from salescast.functions.columns import (
    deal_verdict,
    file_extension,
    month_label,
    month_start,
    parse_order_time,
    round_half_even,
    strip_unicode,
    uniform_hash,
)

__all__ = [
    "deal_verdict",
    "file_extension",
    "month_label",
    "month_start",
    "parse_order_time",
    "round_half_even",
    "strip_unicode",
    "uniform_hash",
]
