"""Reports on accident rows before they are joined to station or weather data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.domain import CASE, LABEL
from pedalcast.functions.clock import labelled_hour, parse_date, time_label
from pedalcast.functions.text import grouped_number, matches, trim_whitespace
from pedalcast.plans.accidents import clean_accidents, load_accidents
from pedalcast.sources.raw import read_accidents

# Validity predicate for the raw values of each checked field.
VALIDITY_CHECKS = {
    "fecha": lambda value: parse_date(value).isNotNull(),
    "hora": lambda value: labelled_hour(time_label(trim_whitespace(value))) >= 1,
    "coordenada_x_utm": lambda value: grouped_number(value).isNotNull(),
    "coordenada_y_utm": lambda value: grouped_number(value).isNotNull(),
    "cod_lesividad": lambda value: matches(value, "[0-9]+"),
}

# A Theta sketch retains 2^14 case numbers: exact up to that size, with 0.8% standard error above.
HLL_LG_CONFIG_K = 14


def accident_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and invalid dates, hours, coordinates and injury codes in each layout."""
    status_cols = [
        F.when(F.isnull(field) | matches(F.col(field), "(?:NULL)?"), "missing")
        .when(is_valid(F.col(field)), "usable")
        .otherwise("unusable")
        .alias(field)
        for field, is_valid in VALIDITY_CHECKS.items()
    ]
    # Use a global aggregate so that layouts with no rows are still reported.
    count_exprs = [
        f"""struct('{layout}' AS layout, '{field}' AS field,
            count_if(layout = '{layout}') AS total,
            count_if(layout = '{layout}' AND {field} = 'missing') AS missing,
            count_if(layout = '{layout}' AND {field} = 'usable') AS usable,
            count_if(layout = '{layout}' AND {field} = 'unusable') AS unusable)"""
        for layout in ("old", "new")
        for field in VALIDITY_CHECKS
    ]
    statuses = read_accidents(spark, data_dir).select("layout", *status_cols)
    return statuses.selectExpr(f"array({', '.join(count_exprs)}) AS lines").select(
        F.inline("lines")
    )


def conflicting_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents whose rows disagree on date, hour or location, and thus on their weather."""
    person_rows = clean_accidents(read_accidents(spark, data_dir), keep=("layout",))
    x = F.col("coordenada_x_utm")
    y = F.col("coordenada_y_utm")
    accidents = person_rows.groupBy(CASE).agg(
        F.count("*").alias("person_rows"),
        F.count_distinct("fecha").alias("dates"),
        F.count_distinct("hora").alias("hours"),
        F.count_distinct(x, y).alias("places"),
        (
            F.bool_or(F.col("layout") == "old") & F.bool_or(F.col("layout") == "new")
        ).alias("in_both_layouts"),
    )
    return accidents.filter(F.greatest("dates", "hours", "places") > 1)


def accident_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each accident by its worst injury, and flag those whose rows have mixed labels."""
    return (
        load_accidents(spark, data_dir)
        .groupBy(CASE)
        .agg(
            F.min("fecha").alias("fecha"),
            F.count("*").alias("person_rows"),
            F.sum(LABEL).alias("severe_rows"),
            F.max(LABEL).alias(LABEL),
            (F.min(LABEL) < F.max(LABEL)).alias("mixed"),
        )
    )


def approx_accident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accidents per district and day, per district and overall.

    A single pass builds one Theta sketch per district and day; the subtotals merge the sketches.
    """
    daily_sketches = (
        load_accidents(spark, data_dir)
        .groupBy("distrito", "fecha")
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(CASE, HLL_LG_CONFIG_K).alias("cases"),
        )
    )
    level = (
        F.when(F.grouping("distrito") == 1, "all")
        .when(F.grouping("fecha") == 1, "district")
        .otherwise("district_day")
    )
    totals = daily_sketches.rollup("distrito", "fecha").agg(
        level.alias("level"),
        F.sum("rows").alias("person_rows"),
        F.theta_sketch_estimate(F.theta_union_agg("cases", HLL_LG_CONFIG_K)).alias(
            "accidents"
        ),
    )
    return totals.select("level", "distrito", "fecha", "person_rows", "accidents")
