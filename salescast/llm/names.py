"""Names for columns that an operator adds for its own work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_prefix(docs: DataFrame) -> str:
    """A prefix that no column of ``docs`` has, in either case."""
    prefix = "_"
    while any(c.lower().startswith(prefix) for c in docs.columns):
        prefix += "_"
    return prefix
