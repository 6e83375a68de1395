"""Reshape a table to a target's schema from a crosswalk of mapping rules.

Each rule maps one target column. Precedence is constant (``special_value``),
then expression (``special_function``, Spark SQL over ``table.column``), then
a source column ``src_table.src_column`` whose NULLs take ``default_value``.
Independently, a rule whose ``src_table`` differs from its
``src_base_table`` left-joins that table on comma-separated key lists paired
by position. Identical joins collapse to one; joins run in dependency order
so a lookup may itself be joined from an earlier lookup.

The crosswalk is configuration: a few rows per target, collected to the
driver once to build ``Column`` expressions. The data never leaves Spark.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsync.functions.casts import cast_to
from feedsync.functions.predicates import matches

RULE_COLUMNS = (
    "dest_table",
    "dest_column",
    "src_base_table",
    "src_table",
    "src_column",
    "base_join_columns",
    "src_join_columns",
    "special_function",
    "special_value",
    "default_value",
    "primary_key",
)
REQUIRED_RULE_COLUMNS = ("dest_table", "dest_column", "src_base_table", "src_table", "src_column")


def _blank(value: object) -> bool:
    return value is None or (isinstance(value, str) and value.strip() == "")


def split_keys(text: str | None) -> tuple[str, ...]:
    if _blank(text):
        return ()
    return tuple(part.strip() for part in str(text).split(","))


@dataclass(frozen=True)
class Rule:
    dest_table: str
    dest_column: str
    src_base_table: str
    src_table: str | None = None
    src_column: str | None = None
    base_join_columns: str | None = None
    src_join_columns: str | None = None
    special_function: str | None = None
    special_value: str | None = None
    default_value: str | None = None
    primary_key: str | None = None

    @property
    def projects(self) -> bool:
        return (
            not _blank(self.special_value)
            or not _blank(self.special_function)
            or (not _blank(self.src_table) and not _blank(self.src_column))
        )

    @property
    def joins(self) -> bool:
        return (
            not _blank(self.src_table)
            and not _blank(self.src_base_table)
            and self.src_table.lower() != self.src_base_table.lower()
        )


@dataclass(frozen=True)
class Join:
    """Left join of ``table`` to ``base`` on ``table.src = base.base`` pairs."""

    table: str
    base: str
    pairs: tuple[tuple[str, str], ...]


@dataclass
class Plan:
    target: str
    rules: list[Rule]
    dropped: list[Rule] = field(default_factory=list)
    joins: list[Join] = field(default_factory=list)


def load_rules(rules: DataFrame) -> list[Rule]:
    """Collect a crosswalk table into rules; exact copies count once."""
    missing = [c for c in REQUIRED_RULE_COLUMNS if c not in [x.lower() for x in rules.columns]]
    if missing:
        raise ValueError(f"crosswalk lacks required columns: {', '.join(missing)}")
    present = {c.lower(): c for c in rules.columns}
    select = [
        (F.col(present[c]) if c in present else F.lit(None).cast("string")).cast("string").alias(c)
        for c in RULE_COLUMNS
    ]
    rows = rules.select(*select).distinct().collect()
    out = [Rule(**{c: r[c] for c in RULE_COLUMNS}) for r in rows]
    return sorted(out, key=lambda r: tuple("" if v is None else v for v in (r.dest_table, r.dest_column) + (r.src_table, r.src_column, r.special_function, r.special_value, r.default_value)))


def join_of(rule: Rule) -> Join:
    src = split_keys(rule.src_join_columns)
    base = split_keys(rule.base_join_columns)
    if not src or len(src) != len(base):
        raise ValueError(
            f"rule {rule.dest_table}.{rule.dest_column}: join keys {rule.src_join_columns!r} and "
            f"{rule.base_join_columns!r} must be non-empty lists of equal length"
        )
    return Join(rule.src_table.lower(), rule.src_base_table.lower(), tuple(zip(src, base)))


def plan_rules(rules: Iterable[Rule], target: str, target_columns: Iterable[str]) -> Plan:
    """Select the target's rules, check them and order their joins.

    Rules naming a column the target lacks are dropped with their joins.
    Two different rules for one column, a lookup joined on two key sets, and
    a join whose base is never reached are errors. A rule with broken join
    keys is tolerated only when another rule joins the same table correctly
    (``validate`` reports it either way).
    """
    columns = {c.lower() for c in target_columns}
    mine = [r for r in rules if r.dest_table.lower() == target.lower()]
    kept = [r for r in mine if r.dest_column.lower() in columns]
    dropped = [r for r in mine if r.dest_column.lower() not in columns]
    if not kept:
        raise ValueError(f"the crosswalk has no usable rules for {target}")
    seen: dict[str, Rule] = {}
    for rule in kept:
        if not rule.projects:
            continue
        key = rule.dest_column.lower()
        if key in seen and seen[key] != rule:
            raise ValueError(f"two rules map {target}.{rule.dest_column}")
        seen[key] = rule
    joins: dict[str, Join] = {}
    malformed: dict[str, ValueError] = {}
    for rule in kept:
        if not rule.joins:
            continue
        try:
            join = join_of(rule)
        except ValueError as exc:
            malformed.setdefault(rule.src_table.lower(), exc)
            continue
        if join.table in joins and joins[join.table] != join:
            raise ValueError(f"{target} joins {join.table} on two different key sets")
        joins[join.table] = join
    for table, exc in malformed.items():
        # A rule whose key lists are broken relies on another rule joining
        # the same table correctly; without one the rules cannot run.
        if table not in joins:
            raise exc
    bases = {r.src_base_table.lower() for r in kept}
    if len(bases) != 1:
        raise ValueError(f"{target} rules start from several base tables: {sorted(bases)}")
    ordered: list[Join] = []
    reached = set(bases)
    pending = sorted(joins.values(), key=lambda j: j.table)
    while pending:
        ready = [j for j in pending if j.base in reached]
        if not ready:
            raise ValueError(f"{target} joins form a cycle or start from an unknown table")
        for join in ready:
            ordered.append(join)
            reached.add(join.table)
        pending = [j for j in pending if j not in ready]
    return Plan(target, kept, dropped, ordered)


def join_lookups(
    tables: Mapping[str, DataFrame],
    base: str,
    joins: Iterable[Join],
) -> DataFrame:
    """Left-join each lookup once to the base, each frame aliased by its name.

    Spark broadcasts a lookup if its size in bytes allows; otherwise both
    sides shuffle and adaptive execution splits skewed base partitions. A
    lookup with repeated keys multiplies base rows; NULL keys never match.
    """
    tables = {k.lower(): v for k, v in tables.items()}
    out = tables[base.lower()].alias(base.lower())
    for join in joins:
        if join.table not in tables:
            raise KeyError(f"lookup table {join.table} was not supplied")
        side = tables[join.table].alias(join.table)
        cond = None
        for src, on in join.pairs:
            test = F.col(f"{join.table}.{src}") == F.col(f"{join.base}.{on}")
            cond = test if cond is None else cond & test
        out = out.join(side, cond, "left")
    return out


def _raw_value(rule: Rule) -> Column:
    if not _blank(rule.special_value):
        return F.lit(rule.special_value)
    if not _blank(rule.special_function):
        return F.expr(f"({rule.special_function})")
    return F.col(f"{rule.src_table.lower()}.{rule.src_column}")


def rule_columns(
    joined: DataFrame,
    plan: Plan,
    target_schema: T.StructType,
    fill_unprojected: bool = False,
    keys: Iterable[str] = (),
) -> list[Column]:
    """The projected columns in target order, each cast to the target type.

    With ``fill_unprojected``, a target column whose only rules join without
    projecting appears as NULL, so the result has one column per ruled
    target column. Key columns in ``keys`` that no rule projects always
    appear as NULL, so such rows are set aside rather than merged.
    """
    by_name = {r.dest_column.lower(): r for r in plan.rules if r.projects}
    ruled = {r.dest_column.lower() for r in plan.rules}
    fill = {k.lower() for k in keys}
    if fill_unprojected:
        fill |= ruled
    nulls = {
        f.name.lower(): F.lit(None).cast(f.dataType).alias(f.name)
        for f in target_schema.fields
        if f.name.lower() in fill and f.name.lower() not in by_name
    }
    fields = [f for f in target_schema.fields if f.name.lower() in by_name]
    raws = [_raw_value(by_name[f.name.lower()]) for f in fields]
    if not raws:
        return list(nulls.values())
    source_types = joined.select(*[r.alias(f"c{i}") for i, r in enumerate(raws)]).schema
    out = []
    for f, raw, src in zip(fields, raws, source_types.fields):
        rule = by_name[f.name.lower()]
        value = cast_to(raw, src.dataType, f.dataType)
        if _blank(rule.special_value) and _blank(rule.special_function) and not _blank(rule.default_value):
            value = F.coalesce(value, F.lit(rule.default_value).cast(f.dataType))
        out.append(value.alias(f.name))
    if nulls:
        made = {c_name.lower(): col for c_name, col in zip([f.name for f in fields], out)}
        made.update(nulls)
        out = [made[f.name.lower()] for f in target_schema.fields if f.name.lower() in made]
    return out


def translate(
    tables: Mapping[str, DataFrame],
    rules: Iterable[Rule],
    target: str,
    target_schema: T.StructType,
    conditions: Mapping[str, object] | None = None,
    carry: Mapping[str, str] | None = None,
    fill_unprojected: bool = False,
    keys: Iterable[str] = (),
    extra_joins: Iterable[Join] = (),
) -> DataFrame:
    """Rows of the base table reshaped to ``target``'s columns.

    ``conditions`` test source columns (``table.column``) after the joins.
    ``carry`` keeps extra base columns under new names, such as the staged
    id used to order new ids. ``extra_joins`` are lookups the conditions
    need, joined when the rules do not already join that table.
    """
    plan = plan_rules(rules, target, target_schema.fieldNames())
    base = plan.rules[0].src_base_table.lower()
    joined_tables = {j.table for j in plan.joins}
    joins = list(plan.joins) + [j for j in extra_joins if j.table not in joined_tables]
    joined = join_lookups(tables, base, joins)
    if conditions:
        joined = joined.where(matches(conditions))
    carried = [F.col(f"{base}.{src}").alias(name) for name, src in (carry or {}).items()]
    return joined.select(*carried, *rule_columns(joined, plan, target_schema, fill_unprojected, keys))


# Finding codes reported by ``validate``.
FINDINGS = (
    "missing_target",
    "dropped_column",
    "no_projection",
    "unequal_join_keys",
    "two_rules_one_column",
    "conflicting_join",
)


def validate(spark: SparkSession, rules: DataFrame, targets: Mapping[str, Iterable[str]]) -> DataFrame:
    """One row per (dest_table, dest_column, finding) for rules that would be
    ignored or break a run. Names compare case-insensitively; a rule can have
    several findings. Every crosswalk row counts, so a duplicated rule is
    reported as two rules for one column.
    """
    present = {c.lower(): c for c in rules.columns}
    cols = [
        (F.col(present[c]) if c in present else F.lit(None).cast("string")).cast("string").alias(c)
        for c in RULE_COLUMNS
    ]
    raw = [Rule(**{c: r[c] for c in RULE_COLUMNS}) for r in rules.select(*cols).collect()]
    target_cols = {t.lower(): {c.lower() for c in cs} for t, cs in targets.items()}
    found: set[tuple[str, str, str]] = set()
    per_column: dict[tuple[str, str], int] = {}
    lookup_keys: dict[tuple[str, str], set] = {}
    for r in raw:
        per_column[(r.dest_table.lower(), r.dest_column.lower())] = per_column.get((r.dest_table.lower(), r.dest_column.lower()), 0) + 1
        if r.joins:
            key = (tuple(k.lower() for k in split_keys(r.src_join_columns)), tuple(k.lower() for k in split_keys(r.base_join_columns)), r.src_base_table.lower())
            lookup_keys.setdefault((r.dest_table.lower(), r.src_table.lower()), set()).add(key)
    for r in raw:
        t, c = r.dest_table.lower(), r.dest_column.lower()
        if t not in target_cols:
            found.add((r.dest_table, r.dest_column, "missing_target"))
        elif c not in target_cols[t]:
            found.add((r.dest_table, r.dest_column, "dropped_column"))
        if not r.projects:
            found.add((r.dest_table, r.dest_column, "no_projection"))
        src, base = split_keys(r.src_join_columns), split_keys(r.base_join_columns)
        if len(src) != len(base):
            found.add((r.dest_table, r.dest_column, "unequal_join_keys"))
        if per_column[(t, c)] > 1:
            found.add((r.dest_table, r.dest_column, "two_rules_one_column"))
        if r.joins and len(lookup_keys[(t, r.src_table.lower())]) > 1:
            found.add((r.dest_table, r.dest_column, "conflicting_join"))
    schema = "dest_table string, dest_column string, finding string"
    return spark.createDataFrame(sorted(found), schema)
