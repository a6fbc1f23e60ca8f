"""Supervised fraud scoring model trained on analyst verdicts."""

import json
import logging
from datetime import UTC, datetime
from functools import cached_property, partial
from typing import Self

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import to_exact_decimal, exceeds_threshold
from paysieve.functions.times import epoch_millis
from paysieve.operators.joins import LookupTable
from paysieve.operators.salting import Salting
from paysieve.operators.verdicts import final_verdicts
from paysieve.plans.risk import features
from paysieve.schemas import DOUBLE, LONG, PAYMENT, schema
from paysieve.session import cached, run_concurrently, new_scratch_path
from paysieve.settings import DEFAULT_THRESHOLD
from paysieve.sources.datasets import HISTORY, REVIEWS
from paysieve.sources.folders import HadoopFolder
from paysieve.sources.tables import Table, save

_log = logging.getLogger(__name__)

DEFAULT_TRAINING_CUTOFF = datetime(2025, 10, 25, tzinfo=UTC)
QUALITY_METRICS = schema(reviewed=LONG, frauds=LONG, model_auc=DOUBLE, rule_auc=DOUBLE)

_METADATA_FILE = "model.json"
_MISSING_VALUE = -1.0
_FALLBACK_SCORE = 0.5
_EXAMPLES_PER_TASK = 50_000


class _ProfileTables:
    """User and merchant profile tables, stored in the model directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._users = Table(spark, f"{folder}/users", features.USER_PROFILE)
        self._merchants = Table(spark, f"{folder}/merchants", features.MERCHANT_PROFILE)

    def learn(self, payments: DataFrame) -> None:
        """Compute and write both tables. Must run before their first use."""
        run_concurrently(
            payments.sparkSession,
            partial(self._users.replace, features.user_profiles(payments)),
            partial(
                self._merchants.replace, features.build_merchant_profiles(payments)
            ),
        )

    def added_to(self, payments: DataFrame) -> DataFrame:
        """Left join ``payments`` with the user and merchant profiles."""
        users, merchants = self._figures
        return users.join(merchants.join(payments, "left"), "left")

    @cached_property
    def _figures(self) -> tuple[LookupTable, LookupTable]:
        return (
            LookupTable(self._users.read(), ["user_id"]),
            LookupTable(self._merchants.read(), ["merchant_id"]),
        )


class FraudModel:
    """A saved random forest, with the user and merchant profiles it was trained on.

    The model directory is write-once, so scores are reproducible across loads. If either class is
    missing from the training data, no forest is fitted and every payment gets the same score.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = folder
        self.quality = Table(spark, f"{folder}/quality", QUALITY_METRICS)
        self._profiles = _ProfileTables(spark, folder)
        metadata = json.loads(HadoopFolder(spark, folder).read_text(_METADATA_FILE))
        self._features = metadata["features"]
        self._forest = None
        if metadata["has_forest"]:
            self._forest = RandomForestClassificationModel.load(f"{folder}/forest")

    @classmethod
    def train(
        cls, payments: DataFrame, reviews: DataFrame, cut: datetime, folder: str
    ) -> Self:
        """Train on the payments and reviews before ``cut``, then save and reload the model.

        If ``features.add_user_history_columns`` was applied to ``payments``, it must also be
        applied at scoring time.
        """
        spark = payments.sparkSession
        model_dir = HadoopFolder(payments.sparkSession, folder)
        if model_dir.names():
            raise FileExistsError(
                f"{folder} is not empty; each model needs a folder of its own"
            )
        feature_names = list(features.profile_features())
        if "previous" in payments.columns:
            feature_names += features.sequence_features()
        verdicts = final_verdicts(reviews.filter(F.col("reviewed_at") < cut))
        train_payments = payments.filter(F.col("timestamp") < epoch_millis(cut))
        with cached(
            train_payments.join(verdicts, "transaction_id", "left")
        ) as train_df:
            profiles = _ProfileTables(spark, folder)
            profiles.learn(train_df)
            forest = _train_random_forest(
                _build_training_examples(train_df, profiles, feature_names)
            )
        if forest:
            forest.save(f"{folder}/forest")
        metadata = {"features": feature_names, "has_forest": bool(forest)}
        model_dir.create_file(_METADATA_FILE, json.dumps(metadata))
        return cls(spark, folder)

    def score(self, payments: DataFrame) -> DataFrame:
        """Add a non-null ``score`` from 0 to 1, where higher means fraud is more likely."""
        if self._forest is None:
            return payments.withColumn("score", F.lit(_FALLBACK_SCORE))
        enriched = self._profiles.added_to(payments)
        scored = self._forest.transform(
            enriched.withColumn("features", _feature_vector(self._features))
        )
        return scored.select(
            *payments.columns, vector_to_array("probability")[1].alias("score")
        )


def _feature_vector(feature_names: list[str]) -> Column:
    feature_exprs = features.profile_features() | features.sequence_features()
    values = [
        F.coalesce(feature_exprs[name].cast("double"), F.lit(_MISSING_VALUE))
        for name in feature_names
    ]
    return array_to_vector(F.array(*values))


def _build_training_examples(
    train_df: DataFrame, profiles: _ProfileTables, feature_names: list[str]
) -> DataFrame:
    """Convert the reviewed payments to labelled feature vectors.

    Each user's own verdicts are subtracted from the merchant profile to prevent target leakage:
    the profile would otherwise include the label, which is unavailable at scoring time.
    """
    reviewed = train_df.dropna(subset="verdict")
    join_keys = ["user_id", "merchant_id"]
    user_merchant_counts = reviewed.groupBy(*join_keys).agg(
        F.count("*").alias("own_reviews"), F.count_if("verdict").alias("own_frauds")
    )
    leave_user_out_counts = {
        "merchant_reviews": F.col("merchant_reviews") - F.col("own_reviews"),
        "merchant_frauds": F.col("merchant_frauds") - F.col("own_frauds"),
    }
    salting = Salting(reviewed, join_keys)
    return (
        salting.join(
            salting.deal(profiles.added_to(reviewed)), user_merchant_counts, "left"
        )
        .withColumns(leave_user_out_counts)
        .select(
            "transaction_id",
            _feature_vector(feature_names).alias("features"),
            F.col("verdict").cast("double").alias("label"),
        )
    )


def _train_random_forest(examples: DataFrame) -> RandomForestClassificationModel | None:
    with cached(examples):
        example_count, fraud_count = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if fraud_count in (0, example_count):
            return None
        # Bootstrap sampling depends on partitioning and row order, so fix both for reproducibility.
        partitioned = examples.repartition(
            example_count // _EXAMPLES_PER_TASK + 4, "transaction_id"
        )
        classifier = RandomForestClassifier(
            numTrees=48, maxDepth=6, minInstancesPerNode=2, seed=1
        )
        return classifier.fit(partitioned.sortWithinPartitions("transaction_id"))


def save_quality_metrics(
    model: FraudModel, scored: DataFrame, threshold: float
) -> None:
    """Save the ROC AUC of the model and of the amount rule on ``scored`` alongside the model."""
    labelled = scored.dropna(subset="verdict").select(
        F.col("verdict").cast("double").alias("label"),
        F.col("score").alias("model_auc"),
        exceeds_threshold(F.col("amount"), to_exact_decimal(threshold))
        .cast("double")
        .alias("rule_auc"),
    )
    reviewed_count, fraud_count = labelled.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    metrics = {"reviewed": reviewed_count, "frauds": fraud_count}
    for score_col in ("model_auc", "rule_auc"):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
        metrics[score_col] = (
            evaluator.evaluate(labelled) if 0 < fraud_count < reviewed_count else None
        )
    _log.info("%s: %s", model.folder, metrics)
    columns = [F.lit(value).alias(name) for name, value in metrics.items()]
    model.quality.replace(
        scored.sparkSession.range(1, numPartitions=1).select(*columns)
    )


def train_fraud_model(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = DEFAULT_TRAINING_CUTOFF,
    folder: str | None = None,
) -> DataFrame:
    """Train on the data available before ``cut`` and score every payment from ``cut`` onward.

    The model is saved in ``folder``, along with holdout metrics for it and for the amount rule.
    """
    history = HISTORY.read(spark, data_dir)
    reviews = REVIEWS.read(spark, data_dir)
    payments = save(
        features.add_user_history_columns(history.select(*PAYMENT.names)), "payments"
    )
    model = FraudModel.train(
        payments, reviews, cut, folder or new_scratch_path(spark, "fraud_model")
    )
    holdout = model.score(payments.filter(F.col("timestamp") >= epoch_millis(cut)))
    with_verdicts = holdout.join(final_verdicts(reviews), "transaction_id", "left")
    scored = save(
        with_verdicts.select("transaction_id", "amount", "verdict", "score"), "scores"
    )
    save_quality_metrics(model, scored, DEFAULT_THRESHOLD)
    return scored.drop("amount")
