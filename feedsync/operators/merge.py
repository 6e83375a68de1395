"""Upserts of a source into a target by primary key.

Parquet tables cannot be updated in place, so the merged target is computed
as a new table: a full outer join on the key with a presence marker on each
side decides each key's action. Both sides hold at most one row per key, so
the join cannot be skewed by a hot key.

=========  =================  ========  =======  ==============
key in     guard on target    upsert    guarded  insert_missing
=========  =================  ========  =======  ==============
source     not evaluated      insert    insert   insert
both       true               update    update   keep
both       false or NULL      update    keep     keep
target     not evaluated      keep      keep     keep
=========  =================  ========  =======  ==============

An update copies every supplied column, NULLs included; target columns the
source lacks keep their value on update and are NULL on insert.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsync.functions.casts import cast_to
from feedsync.functions.predicates import matches

ACTIONS = ("inserted", "updated", "protected", "untouched")
_T = "__t"
_S = "__s"


def conform(source: DataFrame, target_schema: T.StructType, carry: Sequence[str] = ()) -> DataFrame:
    """The source columns the target also has, by name, in target order and
    cast to the target's types. Other source columns are dropped, but for
    those in ``carry``, which follow as they are."""
    have = {c.lower(): c for c in source.columns}
    src_types = {f.name.lower(): f.dataType for f in source.schema.fields}
    cols = []
    for f in target_schema.fields:
        name = f.name.lower()
        if name in have:
            cols.append(cast_to(F.col(f"`{have[name]}`"), src_types[name], f.dataType).alias(f.name))
    return source.select(*cols, *carry)


def check_keys(source: DataFrame, target_schema: T.StructType, keys: Sequence[str]) -> None:
    missing = [k for k in keys if k.lower() not in {c.lower() for c in source.columns}]
    if not keys:
        raise ValueError("a merge needs the target's key columns")
    if missing:
        raise ValueError(f"source lacks key columns {missing}")
    absent = [k for k in keys if k.lower() not in {c.lower() for c in target_schema.fieldNames()}]
    if absent:
        raise ValueError(f"target lacks key columns {absent}")


def merge_actions(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: bool = True,
    guard: Mapping[str, object] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The full outer join of target and source with an ``__action`` column.

    Target columns are prefixed ``__t.``; source columns ``__s.``. ``guard``
    conditions are tested on the target row.
    """
    src = conform(source, target.schema, carry)
    check_keys(src, target.schema, keys)
    t = target.withColumn("__in_t", F.lit(True)).alias(_T)
    s = src.withColumn("__in_s", F.lit(True)).alias(_S)
    cond = None
    for k in keys:
        test = F.col(f"{_T}.`{k}`") == F.col(f"{_S}.`{k}`")
        cond = test if cond is None else cond & test
    joined = t.join(s, cond, "full_outer")
    in_t = F.col(f"{_T}.__in_t").isNotNull()
    in_s = F.col(f"{_S}.__in_s").isNotNull()
    if not update:
        allowed = F.lit(False)
    elif guard:
        allowed = F.coalesce(matches(guard, prefix=_T), F.lit(False))
    else:
        allowed = F.lit(True)
    action = (
        F.when(~in_t, F.lit("inserted"))
        .when(~in_s, F.lit("untouched"))
        .when(allowed, F.lit("updated"))
        .otherwise(F.lit("protected"))
    )
    return joined.withColumn("__action", action)


def merged_columns(
    target_schema: T.StructType, source_columns: Sequence[str], keys: Sequence[str], keep: Sequence[str] = ()
) -> list[Column]:
    """Target columns after the merge, from a frame made by ``merge_actions``.

    Columns in ``keep`` are set on insert and never updated."""
    supplied = {c.lower() for c in source_columns}
    act = F.col("__action")
    takes_source = act.isin("inserted", "updated")
    cols = []
    for f in target_schema.fields:
        tcol = F.col(f"{_T}.`{f.name}`")
        if f.name.lower() in {k.lower() for k in keys}:
            value = F.coalesce(tcol, F.col(f"{_S}.`{f.name}`"))
        elif f.name.lower() in {k.lower() for k in keep} & supplied:
            value = F.when(act == "inserted", F.col(f"{_S}.`{f.name}`")).otherwise(tcol)
        elif f.name.lower() in supplied:
            value = F.when(takes_source, F.col(f"{_S}.`{f.name}`")).otherwise(tcol)
        else:
            value = F.when(act == "inserted", F.lit(None).cast(f.dataType)).otherwise(tcol)
        cols.append(value.cast(f.dataType).alias(f.name))
    return cols


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: bool = True,
    guard: Mapping[str, object] | None = None,
    with_action: bool = False,
    keep: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """The whole target after merging ``source`` (one row per key).

    ``update=False`` inserts missing keys only. ``guard`` limits updates to
    target rows that pass it, such as ``{"record_origin": "FEED"}``. Existing
    rows hold on to their values in the ``keep`` columns, such as an id that
    other tables link to. Source columns in ``carry`` are added as they are,
    NULL where the source lacks the key. The source must hold one row per key
    with no NULL key column.
    """
    supplied = conform(source, target.schema).columns
    actions = merge_actions(target, source, keys, update=update, guard=guard, carry=carry)
    cols = merged_columns(target.schema, supplied, keys, keep)
    cols += [F.col(f"{_S}.`{c}`") for c in carry]
    if with_action:
        cols.append(F.col("__action").alias("action"))
    return actions.select(*cols)


def missing_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The source rows whose key the target lacks, in the target's shape;
    columns that the source lacks are NULL. Only the target's keys are read."""
    src = conform(source, target.schema)
    check_keys(src, target.schema, keys)
    new = src.join(target.select(*keys), list(keys), "left_anti")
    have = {c.lower() for c in new.columns}
    return new.select(
        *[F.col(f"`{f.name}`") if f.name.lower() in have else F.lit(None).cast(f.dataType).alias(f.name) for f in target.schema.fields]
    )


def action_counts(merged: DataFrame, label: str) -> DataFrame:
    """Rows per action for a merge made with ``with_action=True``, all four
    actions present even when zero."""
    spark = merged.sparkSession
    every = spark.createDataFrame([(a,) for a in ACTIONS], "action string")
    counts = merged.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
    return every.join(counts, "action", "left").select(
        F.lit(label).alias("target"), "action", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
