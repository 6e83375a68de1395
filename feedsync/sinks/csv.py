"""Headerless CSV for bulk loaders, and the loader that reads it back.

The dialect doubles quotes inside quoted fields, keeps leading and trailing
spaces, writes NULL and the empty string both as an empty field, and quotes
a field holding the separator, a quote or a line break.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "mode": "FAILFAST",
    "enforceSchema": "true",
    "lineSep": "\n",
}

# Rows per output file; keeps each file, and so each read-back task, bounded.
MAX_RECORDS_PER_FILE = 1_000_000


def _plain(field: T.StructField) -> Column:
    """The field as a bulk loader reads it."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.DecimalType):
        digits = field.dataType.precision - field.dataType.scale
        whole = "9" * max(digits - 1, 0) + "0"
        places = "." + "0" * field.dataType.scale if field.dataType.scale else ""
        return F.trim(F.to_char(column, F.lit(f"MI{whole}{places}")))
    if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
        return column.cast("string")
    return column


def write_csv(df: DataFrame, path: str, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Write ``df`` as headerless CSV files into a new folder ``path``.

    Decimals have all their places and no exponent, and timestamps keep
    fractions of a second.
    """
    written = df.select(*[_plain(f).alias(f.name) for f in df.schema])
    written.write.mode("errorifexists").options(**WRITE_OPTIONS).option(
        "maxRecordsPerFile", str(max_records_per_file)
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headerless CSV by position into ``schema``.

    A record with the wrong number of fields or a value that does not parse
    fails the whole read (the error names the record), so nothing loads.
    """
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


_RECORD = re.compile(r'(?:"(?:[^"]|"")*"|[^"\n])*\n', re.S)


def split_records(text: str) -> list[str]:
    """Split CSV text into records; a line break inside quotes is data."""
    out = [m.group(0)[:-1] for m in _RECORD.finditer(text)]
    consumed = sum(len(r) + 1 for r in out)
    if consumed < len(text):
        out.append(text[consumed:])
    return out


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The raw text of each record of the CSV files at ``path``, with the
    leading integer field parsed as ``objectid``.

    Only the first field is declared, so the reader hands over each longer
    record whole, as it does with records that do not fit a schema. It streams
    the files; a record of one field is just its id.
    """
    options = READ_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "record"}
    found = spark.read.options(**options).schema("objectid int, record string").csv(path)
    return found.select("objectid", F.coalesce("record", F.col("objectid").cast("string"), F.lit("")).alias("record"))
