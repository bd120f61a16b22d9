"""Read semicolon-separated UTF-8 files whose headers differ from file to file.

Spark's CSV reader applies one header to all files by position, which silently misaligns the
columns of a reordered file. This module reads the input splits as text and joins each line to
the header of its own file, so a large file is still parsed in parallel.
"""

import json
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalcast.functions.cells import (
    has_bad_quotes,
    is_blank,
    split_cells,
    strip_byte_order_mark,
)
from pedalcast.functions.text import whole_number
from pedalcast.operators.columns import with_columns_no_pushdown
from pedalcast.operators.joins import join_lookup
from pedalcast.operators.sizing import materialize, with_join_hint
from pedalcast.sources.folders import as_uri
from pedalcast.sources.schemas import HEADER_ALIASES, Schema

HEADER = "header"
OK = "ok"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or a folder recursively, into rows of ``line`` and 1-based ``line_no``.

    ``file_name`` is the file's path relative to the folder.
    """
    lines = _scan_lines(spark, path)
    split_key = ["file_name", "split_start"]
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    lines_before = F.sum("count").over(file_window) - F.col("count")
    offsets = (
        lines.groupBy(*split_key)
        .count()
        .select(*split_key, lines_before.alias("lines_before"))
    )
    line_no_in_split = F.row_number().over(
        Window.partitionBy(*split_key).orderBy("serial")
    )
    return lines.join(with_join_hint(offsets), split_key).select(
        "file_name", (F.col("lines_before") + line_no_in_split).alias("line_no"), "line"
    )


def read_delimited(
    spark: SparkSession, path: str, layout: Schema, optional: Sequence[str] = ()
) -> DataFrame:
    """Read a file or folder into the ``layout`` schema, resolving columns by header name.

    Malformed data lines are kept, with nulls for missing cells. Columns in ``optional`` are
    omitted when no file has them. ``names`` lists the columns of the row's source file.
    """
    lines = _scan_lines(spark, path)
    first_split_lines = lines.filter(F.col("split_start") == 0).withColumnRenamed(
        "serial", "line_no"
    )
    headers = materialize(
        extract_file_headers(first_split_lines).select("file_name", "header", "names")
    )
    if optional:
        in_file = [
            F.arrays_overlap("names", F.lit(_get_header_aliases(name)))
            for name in optional
        ]
        in_any_file = headers.agg(*map(F.bool_or, in_file)).first()
        missing_columns = {
            name for name, found in zip(optional, in_any_file) if not found
        }
        layout = {
            name: data_type
            for name, data_type in layout.items()
            if name not in missing_columns
        }
    rows = _with_cells(lines, headers, layout)
    rows = rows.filter(~is_blank(F.col("text")) & (F.col("cells") != F.col("header")))
    return _cast_cells(rows, layout, keep=["names"])


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``header``, header line number and count of ``lines``.

    ``names`` is the lowercased ``header``. Both are empty if the first line is blank or has
    malformed quotes.
    """
    files = lines.groupBy("file_name").agg(
        F.min("line_no").alias("header_line_no"),
        strip_byte_order_mark(F.min_by("line", "line_no")).alias("text"),
        F.count("*").alias("lines"),
    )
    text = F.col("text")
    header = F.when(is_blank(text) | has_bad_quotes(text), F.array()).otherwise(
        split_cells(text)
    )
    names = F.transform("header", F.lower)
    return files.withColumn("header", header).withColumn("names", names).drop("text")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate each line against its file's header, adding ``verdict`` and ``cell_count``."""
    text = F.col("text")
    cell_count = F.when(is_blank(text) | has_bad_quotes(text), 0).otherwise(
        F.size("cells")
    )
    rows = _with_cells(lines, extract_file_headers(lines), layout={})
    return rows.select(
        *lines.columns,
        _classify_line().alias("verdict"),
        cell_count.alias("cell_count"),
    )


def parse_lines(lines: DataFrame, layout: Schema) -> DataFrame:
    """Parse lines with verdict ``ok`` into the ``layout`` schema, with file name and line number."""
    valid_rows = _with_cells(lines, extract_file_headers(lines), layout).filter(
        _classify_line() == OK
    )
    return _cast_cells(valid_rows, layout, keep=["file_name", "line_no"])


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their input split's offset and a ``serial`` that increases within the split."""
    depth = urlsplit(as_uri(spark, path)).path.rstrip("/").count("/")
    prefix_pattern = rf"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth}}}/?"
    relative_path = F.nullif(
        F.regexp_replace("_metadata.file_path", prefix_pattern, ""), F.lit("")
    )
    escaped_name = F.replace(
        F.coalesce(relative_path, "_metadata.file_name"), F.lit("+"), F.lit("%2B")
    )
    return spark.read.text(str(path), lineSep="\n", recursiveFileLookup=True).select(
        F.url_decode(escaped_name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )


def _with_cells(lines: DataFrame, headers: DataFrame, layout: Schema) -> DataFrame:
    """Split lines into cells and join their file's header and the schema columns' ``positions``.

    Duplicate header names resolve to the first occurrence. Missing columns have position -1.
    """
    aliases_json = json.dumps(list(map(_get_header_aliases, layout)))

    def find_position(aliases: Column) -> Column:
        match_flags = F.transform("names", lambda name: F.array_contains(aliases, name))
        return F.array_position(match_flags, True).cast("int") - 1

    column_aliases = F.from_json(F.lit(aliases_json), "array<array<string>>")
    headers = headers.withColumn(
        "positions", F.transform(column_aliases, find_position)
    )
    rows = join_lookup(lines, headers, ["file_name"], spread_by=["line"], how="inner")
    rows = rows.withColumn("text", strip_byte_order_mark(F.col("line")))
    return with_columns_no_pushdown(rows, cells=split_cells(F.col("text")))


def _get_header_aliases(column: str) -> list[str]:
    return list(HEADER_ALIASES.get(column, [column]))


def _classify_line() -> Column:
    text = F.col("text")
    cells = F.col("cells")
    header = F.col("header")
    return (
        F.when(F.col("line_no") == F.col("header_line_no"), HEADER)
        .when(is_blank(text), "blank")
        .when(has_bad_quotes(text), "bad_quotes")
        .when(cells == header, "repeated_header")
        .when(F.size(cells) < F.size(header), "too_few_cells")
        .when(F.size(cells) > F.size(header), "too_many_cells")
        .otherwise(OK)
    )


def _cast_cells(rows: DataFrame, layout: Schema, keep: Sequence[str]) -> DataFrame:
    # One loop over the positions keeps the generated code small enough for the JVM to compile.
    ordered_cells = F.expr(
        "transform(positions, position -> nullif(get(cells, position), ''))"
    )
    string_rows = rows.select(*keep, ordered_cells.alias("cells")).selectExpr(
        *keep,
        *[f"get(cells, {index}) AS `{name}`" for index, name in enumerate(layout)],
    )
    numeric_columns = {
        name: whole_number(F.col(name), data_type)
        for name, data_type in layout.items()
        if data_type != "string"
    }
    return string_rows.withColumns(numeric_columns)
