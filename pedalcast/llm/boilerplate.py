"""Remove boilerplate lines that repeat across a site's pages, such as menus and footers.

Line frequency is computed per host, so boilerplate on one host does not affect other hosts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.llm.frames import ROW, null_safe_key, nest_columns, unnest_columns
from pedalcast.operators.joins import join_lookup

# Each host's boilerplate hashes are bucketed so that a lookup only scans a short array.
_NUM_BUCKETS = 64

_TRIM_CHARS = " \t\x0b\x0c\r"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL. Other values are treated as site names and kept as is."""
    return F.coalesce(F.lower(F.try_parse_url(url, F.lit("HOST"))), url)


def drop_boilerplate(
    pages: DataFrame, url_col: str = "source", ratio: float = 0.1, fewest_pages: int = 5
) -> DataFrame:
    """Remove boilerplate from ``text`` and add the counts ``n_lines`` and ``n_dropped``.

    A line is boilerplate for a host if it appears on more than ``ratio`` of the host's pages and on
    at least ``fewest_pages``, which protects small hosts. ``url_col`` holds URLs or site names.
    Lines are split on line feeds, compared by a 64-bit hash after trimming whitespace, and counted
    once per page. Blank lines are always kept, and retained lines are not modified.

    Only hashes are shuffled, after map-side aggregation, so neither a large host nor a common line
    becomes a hot key. Regardless of page count, a host's boilerplate line count is at most
    ``1 / ratio`` times its mean number of lines per page.

    Every row is returned and counts as a page, including duplicates. Null text stays null and has
    zero lines; a page containing only boilerplate becomes empty. Pages with a null URL are grouped
    as one host. A line at exactly ``ratio`` is kept. Existing ``n_lines`` and ``n_dropped`` columns
    are overwritten.
    """
    host = null_safe_key(extract_host(F.col(url_col)))
    lookup_df = _find_boilerplate_keys(
        pages.select(host.alias("host"), "text"), ratio, fewest_pages
    )
    # Derive the salt from the whole row, since duplicate pages differ in some other column.
    df = nest_columns(pages, host=host, spread=F.to_json(F.struct("*")))
    df = join_lookup(df, lookup_df, ["host"], ["spread"])
    text = F.col(ROW)["text"]

    def should_keep(line: Column) -> Column:
        key = _line_key(line)
        bucket_keys = F.try_element_at("boilerplate", _bucket_id(key))
        return ~F.coalesce(F.array_contains(bucket_keys, key), F.lit(False))

    df = df.withColumn("lines", F.split(text, "\n"))
    df = df.withColumn("kept", F.filter("lines", should_keep))
    num_dropped = F.zeroifnull(F.array_size("lines") - F.array_size("kept"))
    return unnest_columns(
        df,
        text=F.when(num_dropped > 0, F.array_join("kept", "\n")).otherwise(text),
        n_lines=F.zeroifnull(F.array_size("lines")).cast("long"),
        n_dropped=num_dropped.cast("long"),
    )


def _find_boilerplate_keys(df: DataFrame, ratio: float, fewest_pages: int) -> DataFrame:
    """Return a map of bucket id to boilerplate line hashes for each host that has boilerplate."""
    distinct_keys = F.array_distinct(F.transform(F.split("text", "\n"), _line_key))
    lines_df = df.select("host", F.explode(distinct_keys).alias("key")).dropna()
    line_counts_df = lines_df.groupBy("host", "key").count()
    page_counts_df = df.groupBy("host").agg(F.count("*").alias("pages"))
    frequent_df = join_lookup(
        line_counts_df.filter(F.col("count") >= fewest_pages),
        page_counts_df,
        ["host"],
        ["key"],
    )
    boilerplate_df = frequent_df.filter(F.col("count") / F.col("pages") > ratio)
    buckets_df = boilerplate_df.groupBy(
        "host", _bucket_id(F.col("key")).alias("list")
    ).agg(F.collect_list("key").alias("keys"))
    entries = F.collect_list(F.struct("list", "keys"))
    return buckets_df.groupBy("host").agg(
        F.map_from_entries(entries).alias("boilerplate")
    )


def _line_key(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if it is blank."""
    content = F.btrim(line, F.lit(_TRIM_CHARS))
    return F.when(content != "", F.xxhash64(content))


def _bucket_id(key: Column) -> Column:
    return F.pmod(key, F.lit(_NUM_BUCKETS))
