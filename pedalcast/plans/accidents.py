"""Clean and label the accident rows, one per person involved."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.domain import (
    CATEGORICAL_COLUMNS,
    LABEL,
    OPTIONAL_CATEGORICAL_COLUMNS,
    SEVERE_INJURY_CODES,
)
from pedalcast.functions.clock import parse_date, time_label
from pedalcast.functions.text import clean_cell, grouped_number, matches
from pedalcast.sources.raw import read_accidents
from pedalcast.sources.schemas import ACCIDENT_COLUMNS, OLD_INJURY_COLUMN


def load_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both accident layouts into one typed table with the severity label."""
    return clean_accidents(read_accidents(spark, data_dir))


def severity_label(injury_code: Column | str) -> Column:
    """Return 1 for a serious or fatal injury code (leading zeros allowed), else 0, even if null."""
    codes = "|".join(map(str, SEVERE_INJURY_CODES))
    return F.when(matches(injury_code, f"0*(?:{codes})"), 1).otherwise(0)


def clean_accidents(
    raw_df: DataFrame, keep: tuple[str, ...] = (), own_categories: bool = False
) -> DataFrame:
    """Trim, cast and label raw rows of either layout. No rows are dropped.

    Unparseable values and missing columns become null. With ``own_categories``, the result has
    only the categorical feature columns present in the input, including optional ones. The
    columns in ``keep`` are passed through as the leading columns.
    """
    input_cols = set(raw_df.columns)
    output_cols = ACCIDENT_COLUMNS
    if own_categories:
        missing_cols = {
            *CATEGORICAL_COLUMNS,
            *OPTIONAL_CATEGORICAL_COLUMNS,
        } - input_cols
        output_cols = [
            name
            for name in (*output_cols, *OPTIONAL_CATEGORICAL_COLUMNS)
            if name not in missing_cols
        ]
    string_casts = [
        (
            f"string(`{name}`) AS `{name}`"
            if name in input_cols
            else f"string(NULL) AS `{name}`"
        )
        for name in (*output_cols, OLD_INJURY_COLUMN)
    ]
    cleaned = {name: clean_cell(name) for name in output_cols}
    cleaned |= {
        "fecha": parse_date("fecha"),
        "hora": time_label(cleaned["hora"]),
        "lesividad": F.coalesce(cleaned["lesividad"], clean_cell(OLD_INJURY_COLUMN)),
        "coordenada_x_utm": grouped_number("coordenada_x_utm"),
        "coordenada_y_utm": grouped_number("coordenada_y_utm"),
        LABEL: severity_label("cod_lesividad"),
    }
    return (
        raw_df.selectExpr(*keep, *string_casts)
        .withColumns(cleaned)
        .drop(OLD_INJURY_COLUMN)
    )
