"""Streaming payment scoring with a saved fraud model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.plans.risk.model import DEFAULT_TRAINING_CUTOFF, FraudModel
from paysieve.schemas import BOOLEAN, DOUBLE, STRING, schema
from paysieve.session import new_scratch_path
from paysieve.sources.datasets import HISTORY, INDEX, REVIEWS
from paysieve.sources.folders import HadoopFolder
from paysieve.streaming.job import ForeachBatchJob
from paysieve.streaming.replay import DEFAULT_BATCHES, replay

SCORE = schema(transaction_id=STRING, is_suspicious_rule=BOOLEAN, score=DOUBLE)

_MODEL_MARKER = "model_folder"


class ModelScorer(ForeachBatchJob):
    """Appends each payment's fraud score and rule-based flag to ``scores``.

    Resuming with a different model raises an error, so all scores in a table are comparable.
    """

    def __init__(self, spark: SparkSession, folder: str, model: FraudModel) -> None:
        super().__init__(spark, folder)
        self.scores = self.table("scores", SCORE)
        self._model = model
        job_folder = HadoopFolder(spark, folder)
        if not job_folder.has(_MODEL_MARKER):
            job_folder.create_file(_MODEL_MARKER, model.folder)
        if (original_model_path := job_folder.read_text(_MODEL_MARKER)) != model.folder:
            raise ValueError(
                f"{folder} holds the scores of the model in {original_model_path}"
            )

    def findings(self) -> DataFrame:
        """Return the scores written so far."""
        return self.scores.read()

    def write(self, batch: DataFrame, label: str) -> None:
        self.scores.append(self._model.score(batch), label)


def stream_model_scores(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    cut: datetime = DEFAULT_TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save a model on data available before ``cut``, then score the index as a stream."""
    folder = new_scratch_path(spark, "model_scores")
    history_df = HISTORY.read(spark, data_dir)
    reviews_df = REVIEWS.read(spark, data_dir)
    job = ModelScorer(
        spark, folder, FraudModel.train(history_df, reviews_df, cut, f"{folder}/model")
    )
    replay(
        job, INDEX.read(spark, data_dir), F.unix_micros("indexed_at"), batches=batches
    )
    return job.findings()
