"""Detect unprocessed rows in growing sources and apply them to a store as a batch.

A ledger next to the store records a fingerprint of every row assigned to a batch. New rows are
therefore detected regardless of their file or timestamp, and a redelivered row counts as new.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.operators.sizing import materialize
from pedalcast.sources.batches import BatchTable
from pedalcast.sources.folders import join_path
from pedalcast.sources.keyed_table import KeyedTable

# Default cutoff between the initial load and the first incremental batch.
CUTOFF = "2024-01-25"

_LEDGER_KEY = ["source", "received_at", "fingerprint"]
_LEDGER_SCHEMA = {
    "source": "int",
    "received_at": "timestamp_ntz",
    "fingerprint": "bigint",
    "times": "bigint",
}


class IncrementalStore(Protocol):
    """A store that updates its ``table`` from one DataFrame per source in each batch."""

    table: KeyedTable

    def apply(self, batch: int, *dfs: DataFrame) -> None: ...


def apply_pending_batches(
    store: IncrementalStore, folder: str, sources: Sequence[DataFrame], cutoff: str
) -> int:
    """Bring a store up to date with its sources and return the latest batch id.

    Batch 0 holds rows received before ``cutoff`` and batch 1 holds the rest. Later calls first
    resume any interrupted batch, then apply newly added rows as one more batch.
    """
    ledger = BatchTable(
        sources[0].sparkSession, join_path(folder, "ledger"), _LEDGER_SCHEMA
    )
    if not ledger.batches():
        is_before_cutoff = F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
        for batch, condition in enumerate([is_before_cutoff, ~is_before_cutoff]):
            batch_dfs = [df.filter(condition) for df in sources]
            ledger.append(batch, _build_ledger_entries(batch_dfs))
            store.apply(batch, *batch_dfs)
        return batch

    batch = ledger.batches()[-1]
    if not store.table.has(batch):
        store.apply(batch, *_get_rows_for_entries(ledger.read([batch]), sources))
    pending_entries = materialize(
        _find_pending_entries(sources, ledger.read().drop("batch"))
    )
    if batch == 0 or not pending_entries.isEmpty():
        batch += 1
        ledger.append(batch, pending_entries)
        store.apply(batch, *_get_rows_for_entries(pending_entries, sources))
    return batch


def _build_ledger_entries(sources: Sequence[DataFrame]) -> DataFrame:
    entry_dfs = [
        _add_source_and_fingerprint(df, source_id).select(*_LEDGER_KEY)
        for source_id, df in enumerate(sources)
    ]
    return reduce(DataFrame.union, entry_dfs).withColumn(
        "times", F.lit(1).cast("bigint")
    )


def _find_pending_entries(sources: Sequence[DataFrame], ledger: DataFrame) -> DataFrame:
    """Return the entries that occur more often in the sources than in the ledger.

    Row counts and arrival-time checksums identify the days that differ. Only those are read in full.
    """
    negated_ledger = ledger.withColumn("times", -F.col("times"))
    checksum = F.sum(
        F.hash("source", "received_at") * F.col("times").cast("decimal(20)")
    )
    by_day = (
        _build_ledger_entries(sources)
        .unionByName(negated_ledger)
        .groupBy(F.to_date("received_at").alias("day"))
    )
    daily_diff = by_day.agg(((F.sum("times") != 0) | (checksum != 0)).alias("differs"))
    *filtered_sources, negated_ledger = _filter_by_arrival_date(
        daily_diff.filter("differs").select("day"), [*sources, negated_ledger]
    )
    return _sum_entry_counts(
        _build_ledger_entries(filtered_sources).unionByName(negated_ledger)
    ).filter("times > 0")


def _get_rows_for_entries(
    entries: DataFrame, sources: Sequence[DataFrame]
) -> list[DataFrame]:
    """Return each source's rows that match the ledger entries, repeated by their entry counts."""
    days = entries.select(F.to_date("received_at").alias("day")).distinct()
    copy_index = F.explode(F.sequence(F.lit(1), "times"))
    batch_dfs = []
    for source_id, df in enumerate(_filter_by_arrival_date(days, sources)):
        matched = (
            _add_source_and_fingerprint(df, source_id)
            .distinct()
            .join(_sum_entry_counts(entries).hint("merge"), _LEDGER_KEY)
        )
        batch_dfs.append(
            materialize(matched.select(*df.columns, copy_index).select(*df.columns))
        )
    return batch_dfs


def _add_source_and_fingerprint(df: DataFrame, source_id: int) -> DataFrame:
    fingerprint = F.xxhash64(F.to_json(F.struct(*sorted(df.columns))))
    return df.withColumns({"source": F.lit(source_id), "fingerprint": fingerprint})


def _sum_entry_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*_LEDGER_KEY).agg(F.sum("times").alias("times"))


def _filter_by_arrival_date(
    days: DataFrame, dfs: Sequence[DataFrame]
) -> list[DataFrame]:
    """Filter each DataFrame to rows received on ``days``. Distinct dates are few enough to collect."""
    dates = sorted(
        day for (day,) in days.dropna().select(F.col("day").cast("string")).collect()
    )
    # The lower bound enables Parquet predicate pushdown to skip older files.
    min_date_filter = F.col("received_at") >= F.lit(min(dates, default=None)).cast(
        "timestamp_ntz"
    )
    date_filter = F.to_date("received_at").cast("string").isin(dates)
    return [df.filter(min_date_filter & date_filter) for df in dfs]
