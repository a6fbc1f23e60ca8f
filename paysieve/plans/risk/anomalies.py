"""Unsupervised anomaly detection for payments.

The model is a set of histograms, as in Goldstein and Dengel, "Histogram-based outlier score"
(KI 2012). A payment's score is the sum of the surprisals of its amount, its hour of day and the
time since the user's previous payment (``pace``).
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.times import hour_of_day
from paysieve.operators.ordered import (
    WindowFrame,
    with_window_measures,
    previous_row,
    row_count,
)
from paysieve.plans.risk.features import log_amount
from paysieve.session import materialize
from paysieve.settings import HOME_CURRENCY
from paysieve.sources.datasets import HISTORY
from paysieve.sources.tables import save

_FEATURES = ("home_size", "foreign_size", "hour", "pace")
# Bins are log-scaled, so even the largest 64-bit values have a bin index below this.
_NUM_BINS = 100
_QUANTILE_ACCURACY = 10_000


def _bin_features(history: DataFrame) -> DataFrame:
    """Return each payment's bin index for every feature, or null where it does not apply."""
    order_by = ["timestamp", "transaction_id"]
    windowed = with_window_measures(
        history.select("user_id", *order_by, "amount", "currency"),
        ["user_id"],
        order_by,
        previous=previous_row(order_by),
        payments=row_count(WindowFrame.ALL),
    )
    gap_ms = F.col("timestamp").cast("double") - F.col("previous.timestamp")
    amount_bin = F.floor(log_amount() / 500)
    is_home_currency = F.col("currency") == HOME_CURRENCY
    return windowed.select(
        "transaction_id",
        "user_id",
        F.when(is_home_currency, amount_bin).alias("home_size"),
        F.when(~is_home_currency, amount_bin).alias("foreign_size"),
        hour_of_day(F.col("timestamp")).alias("hour"),
        # Scale by the user's payment count, since short gaps are normal for high-volume users.
        F.floor(F.log1p(gap_ms * F.col("payments"))).alias("pace"),
    )


def _fit_bin_surprisals(binned: DataFrame) -> dict[str, list[float]]:
    """Compute the surprisal (negative log relative frequency) of every bin of each feature."""
    counts = {feature: np.zeros(_NUM_BINS) for feature in _FEATURES}
    histograms = (
        binned.unpivot([], list(_FEATURES), "trait", "bin")
        .dropna()
        .groupBy("trait", "bin")
    )
    for feature, bin_index, count in histograms.count().collect():
        counts[feature][bin_index] = count
    # Only short gaps are suspicious, so pace uses cumulative (lower-tail) counts.
    effective_counts = counts | {"pace": counts["pace"].cumsum()}
    return {
        feature: np.log(
            max(counts[feature].sum(), 1) / effective_counts[feature].clip(min=1)
        ).tolist()
        for feature in _FEATURES
    }


def _flag_top_percent(scored: DataFrame, percent: int) -> DataFrame:
    """Set ``for_review`` on exactly the top ``percent`` of rows, breaking ties by transaction ID.

    A conservative approximate percentile selects the few candidates that need an exact rank.
    """
    score = F.col("anomaly_score")
    cutoff_quantile = max(1 - percent / 100 - 10 / _QUANTILE_ACCURACY, 0.0)
    payment_count, cutoff = scored.agg(
        F.count("*"),
        F.zeroifnull(F.percentile_approx(score, cutoff_quantile, _QUANTILE_ACCURACY)),
    ).first()
    candidates = materialize(scored.filter(score >= cutoff)).withColumn(
        "normality", -score
    )
    ranked = with_window_measures(
        candidates, [], ["normality", "transaction_id"], place=row_count()
    )
    in_top_percent = (F.col("place") - 1) * 100 < payment_count * percent
    return ranked.select(
        *scored.columns, in_top_percent.alias("for_review")
    ).unionByName(scored.filter(score < cutoff).withColumn("for_review", F.lit(False)))


def score_anomalies(history: DataFrame, review_percent: int = 1) -> DataFrame:
    """Compute each payment's ``anomaly_score``; ``for_review`` flags the top ``review_percent``."""
    binned = save(_bin_features(history), "traits")
    surprisals = [
        F.zeroifnull(F.get(F.lit(bin_surprisals), F.col(feature).cast("int")))
        for feature, bin_surprisals in _fit_bin_surprisals(binned).items()
    ]
    scored = binned.select(
        "transaction_id", "user_id", sum(surprisals).alias("anomaly_score")
    )
    return _flag_top_percent(scored, review_percent)


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every payment in the history table and flag the top 1% for review."""
    return score_anomalies(HISTORY.read(spark, data_dir))
