"""Measures that monitoring reports take from the shared tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES = ("stationcode", "matrixname", "analytename", "fractionname", "unitname")
MEASURE = ("matrixname", "analytename", "fractionname")
VISIT = ("stationcode", "sampledate", "analytename", "unitname")


def finite(value: Column) -> Column:
    """True for a number that is neither NULL, NaN nor infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def yearly_trends(results: DataFrame, series: Sequence[str] = SERIES) -> DataFrame:
    """Sen's slope and the Mann-Kendall test for each series with two years or more.

    A year counts with the median of its results, rounded to 6 decimals. A
    missing result flagged as not detected counts as half the detection limit;
    other rows without a finite number are left out. ``slope`` is the median
    change a year over all pairs of years, ``kendall_s`` the pairs that rise less
    those that fall, and ``z`` that sum corrected for ties and continuity. Only
    one number per year of a series is ever held together.
    """
    missing = F.col("result").isNull() | F.isnan("result")
    value = F.when(missing & (F.col("resqualcode") == "ND"), F.col("mdl") / 2).otherwise(F.col("result"))
    yearly = (
        results.withColumn("value", value)
        .where(finite(F.col("value")))
        .groupBy(*series, F.year("sampledate").alias("year"))
        .agg(F.round(F.median("value"), 6).alias("median"))
    )
    listed = yearly.groupBy(*series).agg(F.sort_array(F.collect_list(F.struct("year", "median"))).alias("y")).where(F.size("y") > 1)
    pairs = F.flatten(
        F.transform("y", lambda a: F.transform(
            F.filter("y", lambda b: b["year"] > a["year"]),
            lambda b: F.struct(
                ((b["median"] - a["median"]) / (b["year"] - a["year"])).alias("slope"), F.signum(b["median"] - a["median"]).alias("sign")
            ),
        ))
    )
    add = lambda total, x: total + x
    measured = listed.withColumn("pairs", pairs).withColumn("slopes", F.array_sort(F.col("pairs")["slope"]))
    middle = F.size("slopes")
    # Each year adds (t - 1)(2t + 5) for the t years that share its median, which makes t times that for the group.
    tied = F.transform("y", lambda a: F.size(F.filter("y", lambda b: b["median"] == a["median"])).cast("double"))
    years = F.size("y").cast("double")
    measured = measured.select(
        *series, F.size("y").cast("long").alias("years"),
        F.col("y")[0]["year"].alias("first_year"), F.element_at("y", -1)["year"].alias("last_year"),
        ((F.get("slopes", F.floor((middle - 1) / 2)) + F.get("slopes", F.floor(middle / 2))) / 2).alias("slope"),
        F.aggregate(F.col("pairs")["sign"], F.lit(0.0), add).cast("long").alias("kendall_s"),
        ((years * (years - 1) * (2 * years + 5) - F.aggregate(F.transform(tied, lambda t: (t - 1) * (2 * t + 5)), F.lit(0.0), add)) / 18)
        .alias("variance"),
    )
    s = F.col("kendall_s")
    return measured.withColumn("z", F.when(s == 0, 0.0).otherwise((s - F.signum(s.cast("double"))) / F.sqrt("variance"))).drop("variance")


def nearest_measurements(
    samples: DataFrame, results: DataFrame, measure: Sequence[str] = MEASURE, hours: int = 720
) -> DataFrame:
    """For each sample, the result of each measure taken nearest in time at its station.

    ``samples`` has distinct (stationcode, sampledate). Results up to ``hours``
    before or after count; ties go to the earlier, then to the lowest replicate
    and objectid. A sample without any has one row with NULLs. Time is cut into
    spans of that length, and a sample meets only its own span and both next to
    it, so a station with a long record stays spread over many tasks.
    """
    second = lambda when: F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), when)
    span = lambda when: F.floor(second(when) / (3600 * hours))
    near = F.explode(F.sequence(span(F.col("sampledate")) - 1, span(F.col("sampledate")) + 1))
    apart = F.abs(F.timestamp_diff("MICROSECOND", F.col("sampledate"), F.col("measured_at")))
    taken = results.select(
        "stationcode", F.col("sampledate").alias("measured_at"), *measure, "replicate", F.col("objectid").alias("chemistry_objectid"),
        "result", "unitname", "resqualcode",
    ).withColumn("span", span(F.col("measured_at")))
    values = ("chemistry_objectid", "measured_at", "result", "unitname", "resqualcode")
    best = F.min(F.struct(apart.alias("apart"), "measured_at", "replicate", *[v for v in values if v != "measured_at"])).alias("best")
    found = (
        samples.withColumn("span", near)
        .join(taken, ["stationcode", "span"])
        .where(apart <= hours * 3_600_000_000)
        .groupBy("stationcode", "sampledate", *measure)
        .agg(best)
        .select("stationcode", "sampledate", *measure, *[F.col(f"best.{v}").alias(v) for v in values])
    )
    return samples.join(found, ["stationcode", "sampledate"], "left")


def visit_metrics(measured: DataFrame, visit: Sequence[str] = VISIT) -> DataFrame:
    """Per visit, analyte and unit: places measured, mean and standard deviation
    of the numbers, and the most frequent category with its share.

    Numbers are rounded to 6 decimals; the first of equally frequent categories
    by code point wins. Rows are counted per category first.
    """
    number = F.when(finite(F.col("result")), F.col("result"))
    category = F.nullif("variableresult", F.lit(""))
    keyed = measured.select(F.struct(*visit).alias("visit"), "locationcode", number.alias("number"), category.alias("category"))
    numbers = keyed.groupBy("visit").agg(
        F.count_distinct("locationcode").alias("locations"), F.count("number").alias("measured"),
        F.round(F.avg("number"), 6).alias("mean_result"), F.round(F.stddev_samp("number"), 6).alias("sd_result"),
        F.count("category").alias("categorized"),
    )
    counted = keyed.where("category is not null").groupBy("visit", "category").agg(F.count("*").alias("n"))
    top = counted.groupBy("visit").agg(F.min(F.struct((-F.col("n")).alias("n"), "category")).alias("top"))
    return numbers.join(top, "visit", "left").select(
        "visit.*", "locations", "measured", "mean_result", "sd_result", "categorized",
        F.col("top.category").alias("top_category"), (-F.col("top.n") / F.col("categorized")).alias("top_share"),
    )
