"""Every cast the sync performs goes through this module.

Spark truncates when it casts a fraction to an integer; the targets expect
rounding, so integral targets round first: half away from zero for decimals,
half to even for binary floating point. ANSI mode stays on, so a value that
does not fit fails the job instead of turning into NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text longer than this does not fit a staging column.
STAGING_TEXT_LIMIT = 500

# The decimal type staged floating values take.
STAGING_DECIMAL = T.DecimalType(38, 8)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FLOATING = (T.FloatType, T.DoubleType)


def is_integral(dtype: T.DataType) -> bool:
    return isinstance(dtype, _INTEGRAL)


def is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, _FLOATING)


def is_text(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def cast_to(column: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``column`` of type ``source`` to ``target`` with rounding parity."""
    if source == target:
        return column
    if is_integral(target):
        if isinstance(source, T.DecimalType) and source.scale > 0:
            return F.round(column, 0).cast(target)
        if is_floating(source):
            return F.bround(column, 0).cast(target)
    return column.cast(target)


def staging_value(name: str, dtype: T.DataType) -> Column:
    """Coerce one export column to its staging type.

    Floating NaN becomes NULL and infinity fails; booleans are written
    ``True``/``False``; empty text becomes NULL; everything else is text.
    """
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.TimestampNTZType):
        return c
    if isinstance(dtype, T.TimestampType):
        return c.cast(T.TimestampNTZType())
    if is_integral(dtype):
        return c.cast(T.IntegerType())
    if is_floating(dtype):
        return (
            F.when(F.isnan(c), F.lit(None).cast(STAGING_DECIMAL))
            .when(
                c.isin(float("inf"), float("-inf")),
                F.raise_error(F.concat(F.lit(f"infinite value in column {name}"))).cast(STAGING_DECIMAL),
            )
            .otherwise(c.cast(STAGING_DECIMAL))
        )
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    text = c if is_text(dtype) else c.cast(T.StringType())
    return F.nullif(text, F.lit(""))


def over_limit(columns: list[str], limit: int = STAGING_TEXT_LIMIT) -> Column:
    """True when any of the text ``columns`` is longer than ``limit`` characters."""
    if not columns:
        return F.lit(False)
    tests = [F.coalesce(F.length(F.col(f"`{c}`")) > limit, F.lit(False)) for c in columns]
    out = tests[0]
    for test in tests[1:]:
        out = out | test
    return out

