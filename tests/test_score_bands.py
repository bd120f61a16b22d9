"""Test that PR AUC computed from sorted score arrays matches the row-by-row computation."""

import pytest

from pedalcast.operators import metrics
from tests.compare import collect_sorted


@pytest.fixture
def scores(spark, monkeypatch):
    """Return groups with tied scores, a constant score, no positives or no finite scores.

    Size limits are lowered to force many sorted runs and score ranges.
    """
    monkeypatch.setattr(metrics, "ROWS_PER_RUN", 1)
    monkeypatch.setattr(metrics, "STEPS_PER_MARK", 20)
    monkeypatch.setattr(metrics, "MARKS_PER_BAND", 30)
    return spark.range(0, 50_000, numPartitions=2).selectExpr(
        "array('tied', 'flat', 'mild', 'void', NULL)[int(id % 5)] AS model",
        """CASE model WHEN 'tied' THEN hash(id) % 400 / 400 WHEN 'void' THEN double('nan')
           WHEN 'flat' THEN 0D * hash(id) ELSE nullif(id % 97, 0) * 1D + hash(id) END AS score""",
        "int(NOT model <=> 'mild' AND pmod(hash(id, 1), 9) < 2 + sign(hash(id))) AS label",
        "1 + id % 128 AS times",
    )


@pytest.mark.parametrize(("by", "times"), [(["model"], "times"), ([], None)])
def test_range_partitioned_pr_auc_is_exact(scores, by, times):
    expected = collect_sorted(metrics.area_under_pr(scores, by, "label", times))
    actual = collect_sorted(
        metrics.area_under_pr(scores, by, "label", times, few_groups=True)
    )
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], abs=1e-12
    )


def test_pr_auc_is_independent_of_partitioning(scores):
    original, repartitioned = (
        collect_sorted(metrics.area_under_pr(df, ["model"], "label", few_groups=True))
        for df in (scores, scores.repartition(5))
    )
    assert original == repartitioned


def test_pr_auc_is_empty_without_finite_scores(scores):
    nan_scores_df = scores.filter("model = 'void'")
    assert (
        metrics.area_under_pr(
            nan_scores_df, ["model"], "label", few_groups=True
        ).collect()
        == []
    )
