"""Export folder names and file paths."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def folder_year(folder: Column | str) -> Column:
    """All digits of a folder name read as one number; no digit fails the job.

    ``BenthicData_2004``, ``benthic_2004``, ``2004`` and ``Year 2004`` all
    give 2004.
    """
    name = F.col(folder) if isinstance(folder, str) else folder
    digits = F.regexp_replace(name, r"[^0-9]", "")
    return F.when(
        digits == "",
        F.raise_error(F.concat(F.lit("export folder name has no year: "), name)).cast("int"),
    ).otherwise(digits.cast("int"))


def year_in(name: str) -> int:
    """The year of one folder name, as ``folder_year`` reads it."""
    digits = re.sub("[^0-9]", "", name)
    if not digits:
        raise ValueError(f"export folder name has no year: {name}")
    return int(digits)


def path_part(path: Column, from_end: int) -> Column:
    """The ``from_end``-th segment of a path (1 is the file name), decoded.

    File paths reach Spark as URIs, so a space in a folder name arrives as
    ``%20``; a literal ``+`` is protected before decoding.
    """
    segment = F.element_at(F.split(path, "/"), -from_end)
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))
