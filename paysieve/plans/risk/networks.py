"""Graph analysis of users and the merchants they pay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.operators.components import connected_components
from paysieve.operators.salting import Salting, salted_join
from paysieve.operators.verdicts import confirmed_fraud
from paysieve.session import cached, materialize, get_shuffle_partitions
from paysieve.sources.datasets import HISTORY, REVIEWS

_STEPS_PER_CHECKPOINT = 3


def find_fraud_rings(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the users and merchants connected by confirmed fraud, each with its ring's size.

    A ring is a connected component, identified by its lowest user id.
    """
    # Encode users as even node ids and merchants as odd node ids.
    user_node = (F.col("user_id").cast("long") * 2).alias("node")
    merchant_node = (F.col("merchant_id").cast("long") * 2 + 1).alias("other")
    is_user = F.col("node") % 2 == 0
    fraud_payments = confirmed_fraud(history.dropna(subset="merchant_id"), reviews)
    edges = materialize(fraud_payments.groupBy(user_node, merchant_node).count())
    payment_counts = edges.groupBy("node").agg(F.sum("count").alias("payments"))
    members = materialize(
        connected_components(edges.select("node", "other"))
        .join(payment_counts, "node", "left")
        .withColumn("member_id", F.shiftright("node", 1).cast("int"))
    )
    ring_stats = members.groupBy("component").agg(
        F.min(F.when(is_user, F.col("member_id"))).alias("ring_id"),
        F.count_if(is_user).alias("ring_users"),
        F.count_if(~is_user).alias("ring_merchants"),
        F.sum("payments").alias("ring_payments"),
    )
    return salted_join(members, ring_stats, ["component"]).select(
        F.when(is_user, "user").otherwise("merchant").alias("member_type"),
        "member_id",
        *ring_stats.drop("component").columns,
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of users and merchants linked by confirmed fraud, for investigation."""
    return find_fraud_rings(
        HISTORY.read(spark, data_dir), REVIEWS.read(spark, data_dir)
    )


def propagate_risk(history: DataFrame, reviews: DataFrame, steps: int) -> DataFrame:
    """Return a risk score from 0 to 1 for every user and merchant after ``steps`` iterations.

    Users with confirmed fraud have a base score of 1 and all others 0. Each iteration sets a
    merchant's risk to the mean risk of its users, then a user's risk to the average of their base
    score and their merchants' mean risk. Edges are salted and shuffled once per direction, so
    iterations shuffle only the scores.
    """
    if steps < 1:
        raise ValueError("risk needs at least one step to spread")
    edges = _build_edges(history, reviews)
    user_salting = Salting(edges, ["user_id"])
    merchant_salting = Salting(edges, ["merchant_id"])
    num_partitions = get_shuffle_partitions(history.sparkSession)
    degree = F.count("*").alias("neighbours")
    with (
        cached(
            user_salting.deal(edges).repartition(num_partitions, *user_salting.key)
        ) as edges_by_user,
        cached(
            merchant_salting.deal(edges).repartition(
                num_partitions, *merchant_salting.key
            )
        ) as edges_by_merchant,
    ):
        edges_with_user_risk = edges.withColumn("risk", F.col("base"))
        for step in range(1, steps + 1):
            merchants = edges_with_user_risk.groupBy("merchant_id").agg(
                degree, F.avg("risk").alias("risk")
            )
            if (steps - step) % _STEPS_PER_CHECKPOINT == 0:
                merchants = materialize(merchants)
            users = (
                merchant_salting.join(edges_by_merchant, merchants.drop("neighbours"))
                .groupBy("user_id")
                .agg(degree, ((F.max("base") + F.avg("risk")) / 2).alias("risk"))
            )
            edges_with_user_risk = user_salting.join(
                edges_by_user, users.drop("neighbours")
            )
        users = materialize(users)
    return _select_nodes("user", users).unionByName(
        _select_nodes("merchant", merchants)
    )


def _build_edges(history: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the distinct user-merchant pairs with each user's ``base`` score."""
    merchant_payments = history.dropna(subset="merchant_id")
    pairs = materialize(merchant_payments.select("user_id", "merchant_id").distinct())
    fraud_users = confirmed_fraud(merchant_payments, reviews).select(
        "user_id", F.lit(1.0).alias("base")
    )
    edges = salted_join(pairs, fraud_users.distinct(), ["user_id"], "left")
    return materialize(edges.fillna(0.0, "base"))


def _select_nodes(member_type: str, scores: DataFrame) -> DataFrame:
    member_columns = [
        F.lit(member_type).alias("member_type"),
        F.col(f"{member_type}_id").alias("member_id"),
    ]
    return scores.select(*member_columns, "neighbours", "risk")


def fraud_risk_spread(spark: SparkSession, data_dir: str, steps: int = 10) -> DataFrame:
    """Score users and merchants by their proximity to confirmed fraud."""
    return propagate_risk(
        HISTORY.read(spark, data_dir), REVIEWS.read(spark, data_dir), steps
    )
