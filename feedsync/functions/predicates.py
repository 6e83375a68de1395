"""Row conditions: ANDed equality and membership tests.

A condition set maps a column to a scalar (``column = value``) or to a list,
tuple or set (``column IN values``). Values are passed as literals, never
pasted into SQL text. An empty set passes every row, an empty list passes
none, and NULL never matches.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _column(name: str | Column, prefix: str | None) -> Column:
    if isinstance(name, Column):
        return name
    if prefix and "." not in name:
        return F.col(f"{prefix}.{name}")
    return F.col(name)


def matches(conditions: Mapping[str | Column, object] | None, prefix: str | None = None) -> Column:
    """A boolean column that is true where every condition holds.

    A comparison with NULL gives NULL, which a filter rejects; plain
    comparisons are what Spark pushes down to file scans. Where the result is
    negated or stored, wrap it in ``coalesce(..., false)``.
    """
    if conditions is None:
        return F.lit(True)
    if not isinstance(conditions, Mapping):
        raise TypeError("conditions must be a mapping of column to value or values")
    out = F.lit(True)
    for name, value in conditions.items():
        col = _column(name, prefix)
        if value is None:
            raise ValueError(f"condition on {name} has no value; NULL never matches")
        if isinstance(value, (list, tuple, set, frozenset)):
            values = list(value)
            if any(v is None for v in values):
                raise ValueError(f"condition on {name} lists NULL, which never matches")
            test = col.isin(values) if values else F.lit(False)
        else:
            test = col == F.lit(value)
        out = out & test
    return out
