"""Row-by-row comparison of two states of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_versions(old: DataFrame, new: DataFrame, keys: Sequence[str], id_col: str = "objectid") -> DataFrame:
    """One row per key of either table: ``keys, change, changed_columns,
    old_<id>, new_<id>``.

    ``change`` is added, removed, changed or unchanged. ``changed_columns``
    names the differing columns in table order, NULL unless changed. NULL
    equals NULL. Both tables hold one row per key without NULL key columns.
    """
    values = [c for c in new.columns if c not in keys]
    before = old.select(*keys, F.struct(*values).alias("old"))
    after = new.select(*keys, F.struct(*values).alias("new"))
    differing = F.concat_ws(
        ",", *[F.when(~F.col(f"old.`{c}`").eqNullSafe(F.col(f"new.`{c}`")), F.lit(c)) for c in values]
    )
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(differing != "", "changed")
        .otherwise("unchanged")
    )
    return before.join(after, list(keys), "full_outer").select(
        *keys,
        change.alias("change"),
        F.when(change == "changed", differing).alias("changed_columns"),
        F.col(f"old.{id_col}").alias(f"old_{id_col}"),
        F.col(f"new.{id_col}").alias(f"new_{id_col}"),
    )
