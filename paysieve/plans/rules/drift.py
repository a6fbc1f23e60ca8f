"""Drift detection for incoming amounts against the baseline used for the threshold and models."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.amounts import is_finite
from paysieve.functions.times import utc_date
from paysieve.sources.datasets import HISTORY, RECORDS

# Inclusive upper bounds of the amount histogram bins; an overflow bin follows the last.
BIN_UPPER_BOUNDS = (
    0,
    100,
    1_000,
    3_000,
    10_000,
    30_000,
    100_000,
    300_000,
    1_000_000,
    10_000_000,
)
# Conventional PSI cutoffs: stable up to the first value, drifted above the second.
STABLE_PSI, DRIFTED_PSI = 0.1, 0.25
MIN_SAMPLE_SIZE = 100

# Additive smoothing for the baseline bins, so an empty bin has a nonzero share and a defined log.
_PSEUDO_COUNT = 0.5
# Smooth each day with this many baseline-distributed payments, so a few cannot dominate the PSI.
_TYPICAL_PAYMENTS = 50


def _bin_counts() -> Column:
    """Return an aggregate expression for the array of amount counts per bin."""
    cumulative_counts = [
        F.count_if(F.col("amount") <= bound) for bound in BIN_UPPER_BOUNDS
    ]
    return F.array(
        *[high - low for low, high in pairwise([0, *cumulative_counts, F.count("*")])]
    )


def compute_drift(records: DataFrame, history: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) against history per UTC receipt day and currency.

    ``finding`` is "stable", "shifting", "drifted" (the threshold should be reviewed), or "too_few"
    if either side has fewer than ``MIN_SAMPLE_SIZE`` payments. The PSI is null for a currency that
    is missing from history.
    """
    baseline_histograms = history.groupBy("currency").agg(
        F.count("*").alias("history_count"), _bin_counts().alias("usual")
    )
    daily_histograms = (
        records.filter(is_finite(F.col("amount")))
        .groupBy(utc_date(F.col("received_at")).alias("received_date"), "currency")
        .agg(F.count("*").alias("record_count"), _bin_counts().alias("seen"))
    )
    history_count = F.zeroifnull("history_count")
    record_count = F.col("record_count")

    def psi_term(observed_count: Column, baseline_count: Column) -> Column:
        expected = (baseline_count + _PSEUDO_COUNT) / (
            history_count + _PSEUDO_COUNT * (len(BIN_UPPER_BOUNDS) + 1)
        )
        actual = (observed_count + _TYPICAL_PAYMENTS * expected) / (
            record_count + _TYPICAL_PAYMENTS
        )
        return (actual - expected) * F.ln(actual / expected)

    psi_terms = F.zip_with("seen", "usual", psi_term)
    psi = F.round(F.aggregate(psi_terms, F.lit(0.0), lambda acc, x: acc + x), 6)
    finding = (
        F.when(F.least(history_count, record_count) < MIN_SAMPLE_SIZE, "too_few")
        .when(F.col("psi") <= STABLE_PSI, "stable")
        .when(F.col("psi") <= DRIFTED_PSI, "shifting")
        .otherwise("drifted")
    )
    return (
        daily_histograms.join(baseline_histograms, "currency", "left")
        .withColumn("psi", psi)
        .withColumns({"history_count": history_count, "finding": finding})
        .select(
            "received_date",
            "currency",
            "record_count",
            "history_count",
            "psi",
            "finding",
        )
    )


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily drift of incoming amounts from history, per currency."""
    return compute_drift(RECORDS.read(spark, data_dir), HISTORY.read(spark, data_dir))
