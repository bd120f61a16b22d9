"""Time series stored as one row per day, with the day's entries in an array.

This layout reduces the rows in every shuffle and sort by a factor of 24, and bounds a series' row
count by its number of days, however many readings it has. ``entries`` is a non-empty array of
structs in ascending order of ``tick``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.operators.columns import with_columns_no_pushdown
from pedalcast.operators.joins import join_salted

# Output columns of ``unpack`` and ``unpack_at_tick``: an entry and its two lags.
LAG_STEPS = ("current", "previous", "second_previous")


def with_history(daily_df: DataFrame, by: Sequence[str], day_col: str) -> DataFrame:
    """Add ``history``: the series' last two entries before the day, oldest first, or nulls."""
    window = Window.partitionBy(*by).orderBy(day_col)
    last, second_last = (
        F.try_element_at("entries", F.lit(index)) for index in (-1, -2)
    )
    second_previous = F.coalesce(
        F.lag(second_last).over(window), F.lag(last, 2).over(window)
    )
    return daily_df.withColumn(
        "history", F.array(second_previous, F.lag(last).over(window))
    )


def unpack(daily_df: DataFrame) -> DataFrame:
    """Explode daily rows with ``history`` into one row per entry, including its two lags."""
    indexes = F.sequence(F.lit(0), F.size("entries") - 1)
    return _with_lag_entries(daily_df.withColumn("_index", F.explode(indexes)))


def unpack_at_tick(daily_df: DataFrame, tick: Column) -> DataFrame:
    """Extract the entry at ``tick`` and its two lags. All are null if the day lacks that entry."""
    position = F.nullif(F.array_position("entries.tick", tick), F.lit(0))
    return _with_lag_entries(
        with_columns_no_pushdown(daily_df, _index=position.cast("int") - 1)
    )


def entries_at_tick(tick: Column) -> Column:
    """Return the day's entry at ``tick`` as a single-element array, or an empty array."""
    return F.filter("entries", lambda entry: entry["tick"] == tick)


def align_lags_to_ticks(df: DataFrame) -> DataFrame:
    """Align the lags to exactly one and two ticks back, with nulls where the series has a gap."""

    def entry_if_lag_matches(entry_col: str, lag: int) -> Column:
        return F.when(
            F.col("current.tick") - F.col(f"{entry_col}.tick") == lag, F.col(entry_col)
        )

    second_lag = F.coalesce(
        entry_if_lag_matches("previous", 2), entry_if_lag_matches("second_previous", 2)
    )
    return df.withColumns(
        {"previous": entry_if_lag_matches("previous", 1), "second_previous": second_lag}
    )


def join_as_of(
    df: DataFrame, daily_df: DataFrame, by: Sequence[str], day_col: str, tick: Column
) -> DataFrame:
    """Add ``latest``: the series' last entry at or before each row's tick, with no lookback limit.

    The days requested by ``df`` are unioned with the series and forward-filled with its last
    entry. The result is then equi-joined back to ``df``, which is read more than once.
    """
    join_keys = [*by, day_col]
    requested_days = df.select(*join_keys).distinct().withColumn("_asked", F.lit(True))
    timeline = daily_df.select(*join_keys, "entries").unionByName(
        requested_days, allowMissingColumns=True
    )
    # Sort each requested day after the series' own row for that day.
    window = Window.partitionBy(*by).orderBy(day_col, F.col("_asked").asc_nulls_first())
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_entry = F.last(F.try_element_at("entries", F.lit(-1)), ignorenulls=True).over(
        running_window
    )
    candidate_entries = F.concat(F.array(F.lag("_last").over(window)), "entries")
    lookup = (
        timeline.withColumn("_last", last_entry)
        .withColumn("_reachable", candidate_entries)
        .withColumn(
            "_reachable", F.last("_reachable", ignorenulls=True).over(running_window)
        )
        .filter("_asked")
        .select(*join_keys, "_reachable")
    )
    entries_as_of = F.filter("_reachable", lambda entry: entry["tick"] <= tick)
    joined = join_salted(df, lookup, join_keys, spread_by=df.columns)
    return joined.select(
        *df.columns, F.try_element_at(entries_as_of, F.lit(-1)).alias("latest")
    )


def _with_lag_entries(daily_df: DataFrame) -> DataFrame:
    """Extract the entry at ``_index`` and its two lags, which may come from ``history``."""

    def get_entry(index: str) -> Column:
        return F.expr(
            f"IF({index} >= 0, get(entries, {index}), get(history, {index} + 2))"
        )

    lag_cols = {
        name: get_entry(f"_index - {lag}") for lag, name in enumerate(LAG_STEPS)
    }
    return daily_df.withColumns(lag_cols).drop("_index", "entries", "history")
