"""Score a stream of feature rows."""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.domain import CASE, LABEL
from pedalcast.learning.models import fit_model, score, load_or_fit_model
from pedalcast.learning.preparation import get_training_rows
from pedalcast.learning.recipes import LOGISTIC, Recipe
from pedalcast.sources.folders import join_path, resolve_output_folder
from pedalcast.sources.study import STUDY_TABLE, read_study, stream_study
from pedalcast.sources.tables import read_append_table, table_path, table_version
from pedalcast.streaming.runner import AVAILABLE_NOW, Pace, run

# Output table for the scores.
SCORES_TABLE = "severity_scores"
SCORE_SCHEMA = {CASE: "string", LABEL: "int", "score": "double", "prediction": "int"}


def stream_severity_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    trigger: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score feature rows as they arrive, using the model stored in ``output``.

    If no model exists, first fit and save a logistic regression on the training rows. Checkpoints
    and scores are stored per feature table version in a ``source-N`` subdirectory, so a rebuilt
    table is rescored from scratch.
    """
    output_dir = resolve_output_folder(spark, output, "severity-scores")
    model = load_or_fit_model(
        spark,
        output_dir,
        lambda: fit_model(
            get_training_rows(read_study(spark, data_dir)), Recipe(LOGISTIC)
        ),
    )
    output_dir = join_path(
        output_dir, f"source-{table_version(spark, data_dir, STUDY_TABLE)}"
    )
    scores = score(
        model, stream_study(spark, data_dir, trigger.files_per_batch)
    ).select(*SCORE_SCHEMA)
    writer = scores.writeStream.format("parquet").option(
        "path", table_path(output_dir, SCORES_TABLE)
    )
    run(writer, output_dir, trigger)
    return read_append_table(spark, output_dir, SCORES_TABLE, SCORE_SCHEMA)
