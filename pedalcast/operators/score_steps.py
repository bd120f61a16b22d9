"""Executor-side functions for ranking large numbers of scores.

The ``Steps`` of a precision-recall curve are passed between tasks as pickled arrays in a single
binary column.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Trapezoid heights are split into two integers of this many bits, so sums are exact in any order.
HEIGHT_BITS = 26


class Steps(NamedTuple):
    """Distinct scores in ascending order, with the total and positive row counts for each."""

    score: np.ndarray
    scored: np.ndarray
    positives: np.ndarray

    @classmethod
    def of(
        cls, score: np.ndarray, scored: np.ndarray, positives: np.ndarray
    ) -> "Steps":
        """Build steps from unsorted rows by summing the counts per distinct score."""
        order = np.argsort(score)
        score = score.take(order)
        starts = np.flatnonzero(np.append(True, score[1:] != score[:-1]))
        sums = (
            np.add.reduceat(n.take(order), starts, dtype=np.int64)
            for n in (scored, positives)
        )
        return cls(
            score.take(starts),
            *(n.astype(np.min_scalar_type(-n.max() - 1)) for n in sums),
        )


def sorted_runs(
    keys: Sequence[str], most_rows: int, stride: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a sorted run of ``steps`` per group for each chunk of about ``most_rows`` rows.

    ``marks`` samples the run's distinct scores at intervals of ``stride``.
    """
    for table in _chunk_record_batches(batches, most_rows):
        aggregations = [(name, "list") for name in Steps._fields]
        groups = table.group_by(keys, use_threads=False).aggregate(aggregations)
        for i in range(len(groups)):
            steps = Steps.of(
                *(
                    np.asarray(groups[f"{name}_list"][i].values)
                    for name, _ in aggregations
                )
            )
            samples = pa.array(
                [steps.score[stride - 1 :: stride].tolist()], pa.list_(pa.float64())
            )
            key = {name: groups[name].take([i]).combine_chunks() for name in keys}
            yield pa.record_batch(
                key | {"marks": samples, "steps": [pickle.dumps(tuple(steps))]}
            )


def cut_runs(
    keys: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each run at its ``borders``, yielding the ``steps`` and totals per score ``band``."""
    for runs in batches:
        for i in range(len(runs)):
            steps = Steps(*pickle.loads(runs["steps"][i].as_buffer()))
            bands = np.searchsorted(runs["borders"][i].as_py() or [], steps.score)
            starts = np.flatnonzero(np.diff(bands, prepend=-1))
            pieces = list(zip(*(np.split(array, starts[1:]) for array in steps)))
            yield pa.record_batch(
                {
                    **{name: runs[name].take([i] * len(pieces)) for name in keys},
                    "band": bands.take(starts),
                    "scored": [int(scored.sum()) for _, scored, _ in pieces],
                    "positives": [int(positives.sum()) for _, _, positives in pieces],
                    "steps": list(map(pickle.dumps, pieces)),
                }
            )


def compute_band_area(keys: Sequence[str], pieces: pa.Table) -> pa.Table:
    """Compute one score band's counts and unnormalized area under the precision-recall curve.

    The area is the sum of trapezoid heights weighted by positive counts, returned in fixed point
    as the sums of the high (``coarse``) and low (``fine``) bits.
    """
    runs = (pickle.loads(payload.as_buffer()) for payload in pieces["steps"])
    steps = Steps.of(*map(np.concatenate, zip(*runs)))
    scored, positives = (counts[::-1].astype(np.int64) for counts in steps[1:])
    predicted_pos = pieces["scored_above"][0].as_py() + scored.cumsum()
    tp = pieces["positives_above"][0].as_py() + positives.cumsum()
    # The curve's first point has no predecessor, so it reuses its own precision.
    prev_precision = np.divide(
        tp - positives,
        predicted_pos - scored,
        out=tp / predicted_pos,
        where=predicted_pos > scored,
    )
    heights = np.rint(
        (tp / predicted_pos + prev_precision) / 2 * 4**HEIGHT_BITS
    ).astype(np.int64)
    coarse, fine = (positives @ bits for bits in np.divmod(heights, 2**HEIGHT_BITS))
    sums = {
        "scored": scored.sum(),
        "positives": positives.sum(),
        "coarse": coarse,
        "fine": fine,
    }
    key = {name: pieces[name].take([0]) for name in keys}
    return pa.table(key | {name: [int(total)] for name, total in sums.items()})


def _chunk_record_batches(
    batches: Iterable[pa.RecordBatch], most_rows: int
) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + len(batch)) >= most_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)
