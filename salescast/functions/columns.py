"""Column -> Column helpers shared by the operators.

Every helper is a composition of built-in Spark SQL expressions, so it stays
inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order-date shapes: "yyyy-MM-dd HH:mm:ss" or a bare "yyyy-MM-dd" (midnight).
ORDER_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?: (\d{2}):(\d{2}):([0-5]\d))?\z"

# Any Unicode white space (Java regex with UNICODE_CHARACTER_CLASS).
_UNICODE_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_time(c: Column | str) -> Column:
    """Parse an order date string into a zoneless timestamp, NULL when unreadable.

    Leading and trailing spaces are ignored. Only the two accepted shapes are read and
    the result must be a real calendar time (no 2024-02-30, no hour 25). One regular
    expression checks the shape; the parts are then cut at fixed positions and assembled
    with ``try_make_timestamp_ntz``, so the session time zone plays no part.
    """
    s = F.trim(_col(c))
    ok = s.rlike(ORDER_TIME_PATTERN)
    with_time = F.length(s) == 19

    def part(pos: int, size: int) -> Column:
        return F.substring(s, pos, size).cast("int")

    seconds = F.substring(s, 18, 2).cast("decimal(16,6)")
    ts = F.try_make_timestamp_ntz(
        part(1, 4),
        part(6, 2),
        part(9, 2),
        F.when(with_time, part(12, 2)).otherwise(F.lit(0)),
        F.when(with_time, part(15, 2)).otherwise(F.lit(0)),
        F.when(with_time, seconds).otherwise(F.lit(0).cast("decimal(16,6)")),
    )
    return F.when(ok, ts)


def month_start(c: Column | str) -> Column:
    """First day of the month as a DATE (``trunc`` keeps zoneless input zoneless)."""
    return F.trunc(F.to_date(_col(c)), "month")


def month_label(c: Column | str) -> Column:
    """``YYYY-MM`` text for a date."""
    return F.date_format(_col(c), "yyyy-MM")


def round_half_even(c: Column | str, digits: int = 0) -> Column:
    """Banker's rounding, as Python's ``round`` does for quantities and scores."""
    return F.bround(_col(c), digits)


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; interior characters stay."""
    return F.regexp_replace(_col(c), _UNICODE_EDGE_SPACE, "")


def file_extension(name: Column | str) -> Column:
    """Lower-cased last suffix, dot included (``.wav``); empty when the only dot leads the name."""
    n = _col(name)
    ext = F.regexp_extract(n, r"(?s)^.+(\.[^.]*)$", 1)
    return F.lower(ext)


def deal_verdict(p: Column | str, threshold: float = 0.5) -> Column:
    """Label a win probability; the unrounded probability decides."""
    return F.when(_col(p) >= F.lit(threshold), F.lit("Likely to Close")).otherwise(F.lit("Unlikely to Close"))


def uniform_hash(*cols: Column | str, seed: int = 42) -> Column:
    """A reproducible value in [0, 1) from row content, independent of partitioning."""
    h = F.xxhash64(F.lit(seed), *[_col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 53)).cast("double")) / F.lit(float(1 << 53))


def plain_decimal_text() -> str:
    """Regex for a plain decimal number: sign, digits, optional fraction and exponent."""
    return r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def plain_integer_text() -> str:
    """Regex for an optional sign followed by digits."""
    return r"^[+-]?\d+\z"


def pin(df, **columns: Column):
    """Add columns that are computed once per row, however often later steps use them.

    A filter on a derived column is normally pushed below the projection that derives it,
    with the defining expression copied into the filter; for an expensive value (a parsed
    JSON document) that means parsing it again for every use. Producing the values from a
    one-row generator stops the copy: later steps read them as plain input columns.
    """
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
