"""Upsample and downsample documents so that each source matches its target mixture weight.

Uses only built-in Spark functions. Sources are never collected to the driver, so high-cardinality
sources such as web hosts are supported.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.draws import uniform
from pedalcast.llm.frames import (
    null_safe_key,
    add_global_row_number,
    nest_columns,
    unnest_columns,
)
from pedalcast.operators.joins import join_lookup
from pedalcast.operators.ranking import with_running_totals
from pedalcast.operators.sizing import materialize

# Weights keyed by source name, or a sequence that is cycled over the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Null text counts as 0."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    most_repeats: float = 4.0,
    size: Column | None = None,
    seed: int = 0,
    keep_untaken: bool = False,
) -> DataFrame:
    """Resample documents by source, returning one row per copy with a zero-based ``copy`` index.

    ``compute_sampling_rates`` allocates ``budget`` times the total ``size`` (by default the word
    count of ``text``) across sources. Its ``source_size``, ``target`` and ``rate`` columns are also
    added. Each document is emitted ``floor(rate)`` times, plus once more with probability equal to
    the fractional part. The random draw is a hash of ``seed`` and ``doc_id``, so it is deterministic
    across reruns and task retries. With ``keep_untaken``, each unsampled document is kept as one row
    with a null ``copy``.

    Sizes are pre-aggregated per task, and rates are attached with a broadcast or salted join
    depending on their measured size, so a large source does not become a hot key.

    Null is treated as a separate source. A null size or text counts as 0, and the document is still
    sampled normally. Rows with the same id, including null, are counted separately but share one
    draw. Existing columns with the four output names are replaced. Empty input produces no rows.
    """
    nested = nest_columns(
        documents,
        source=F.col("source").cast("string"),
        size=word_count(F.col("text")) if size is None else size,
        draw=uniform("mixing", seed, "doc_id"),
    )
    source_sizes = nested.groupBy("source").agg(
        F.zeroifnull(F.sum("size")).alias("source_size")
    )
    rates = compute_sampling_rates(source_sizes, weights, budget, most_repeats)
    join_key = {"source": null_safe_key(F.col("source"))}
    with_rates = join_lookup(
        nested.withColumns(join_key), rates.withColumns(join_key), ["source"], ["draw"]
    )

    base_copies = F.floor("rate")
    copy_count = base_copies + (F.col("draw") < F.col("rate") - base_copies).cast(
        "long"
    )
    copy_indices = F.when(
        copy_count > 0, F.sequence(F.lit(0), (copy_count - 1).cast("int"))
    )
    sampled = with_rates.withColumn(
        "copy", (F.explode_outer if keep_untaken else F.explode)(copy_indices)
    )
    added_columns = ("source_size", "target", "rate", "copy")
    return unnest_columns(sampled, **{name: F.col(name) for name in added_columns})


def compute_sampling_rates(
    source_sizes: DataFrame, weights: Weights, budget: float, most_repeats: float
) -> DataFrame:
    """Compute a ``target`` size and sampling ``rate`` for each ``source`` from its ``source_size``.

    The budget is allocated by weight. Each target is capped at ``most_repeats`` times the source
    size, and the excess is redistributed until no target exceeds its cap. If every source is
    capped, the remaining budget is unused. A weight sequence is cycled over the sources in code
    point order, nulls last. Sources missing from a weight mapping get weight 0. Sources with zero
    weight or size get a target and rate of 0.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, budget, most_repeats) < 0:
        raise ValueError(
            "weights must be given, and no weight, budget or limit may be negative"
        )
    sources = _assign_weights(materialize(source_sizes), weights)
    sources = sources.withColumn("stop", F.col("source_size") * float(most_repeats))
    total_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)

    # Water-filling: sources reach their caps in this order. For each source, assume earlier ones
    # are capped and split the remaining budget across it and the later ones. The highest resulting
    # level is the true size per unit of weight.
    order_by = [F.col("stop") / F.col("weight"), "source"]
    cumulative = with_running_totals(
        sources.filter("weight > 0"), [], order_by, ["stop", "weight"]
    )
    remaining_budget = total_budget - (F.col("stop_so_far") - F.col("stop"))
    remaining_weight = F.col("weight_total") - F.col("weight_so_far") + F.col("weight")
    size_per_weight = (
        cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )

    target = F.least("stop", F.col("weight") * size_per_weight)
    rate = F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _assign_weights(source_sizes: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.array(*[null_safe_key(F.lit(name)) for name in weights])
        weight_map = F.map_from_arrays(
            keys, F.lit([float(w) for w in weights.values()])
        )
        weight = F.try_element_at(weight_map, null_safe_key(F.col("source")))
        return source_sizes.withColumn("weight", F.zeroifnull(weight))
    ranked = add_global_row_number(source_sizes, [F.asc_nulls_last("source")], "place")
    weight_index = (F.col("place") % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", F.get(F.lit([float(w) for w in weights]), weight_index)
    )
