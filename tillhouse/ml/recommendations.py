"""Cluster-based product recommendations.

Customers are assigned to a few clusters by a multinomial mixture, fitted with hard
expectation-maximization. Each cluster ranks the whole catalog by how many of its members bought
each product, and a customer gets the top-ranked products they haven't purchased. There are no
product pairs or customer-by-product scores to compute, so the cost is linear in the number of purchases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
)

from tillhouse.functions.money import total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordering import with_running_aggregates
from tillhouse.storage.scratch import materialize, release

# Pseudo-counts (in purchases) that smooth per-product and per-cluster distributions towards the global ones.
PRODUCT_PRIOR = 2
GROUP_PRIOR = 100
RANKS_PER_ROW = 1_000


def recommend(
    purchases: DataFrame, top_k: int = 10, num_clusters: int = 8, iterations: int = 2
) -> DataFrame:
    """Recommend up to ``top_k`` products per customer from ``(customer_key, product_key)`` rows, ranked best first."""
    history = materialize(
        purchases.select("customer_key", "product_key").dropna().distinct()
    )
    assignments = _init_clusters(history, num_clusters)
    for _ in range(iterations):
        assignments = _reassign_clusters(history, assignments, num_clusters)
    return _top_unpurchased_products(
        history,
        assignments,
        materialize(_rank_products(history, assignments, num_clusters)),
        top_k,
    )


def _init_clusters(history: DataFrame, num_clusters: int) -> DataFrame:
    """Seed one cluster with the buyers of each best seller.

    A customer who bought several is assigned by the least popular one, as it is the most informative.
    """
    best_sellers = (
        history.groupBy("product_key")
        .count()
        .orderBy(desc("count"), "product_key")
        .take(num_clusters)
    )
    position = array_position(
        lit([row.product_key for row in best_sellers]).cast("array<bigint>"),
        col("product_key"),
    )
    return (
        history.filter(position > 0)
        .groupBy("customer_key")
        .agg((F.max(position) - 1).alias("group"))
    )


def _count_buyers_per_cluster(
    history: DataFrame, assignments: DataFrame, num_clusters: int
) -> tuple[DataFrame, list[int]]:
    """Return each product's ``buyers`` as an array of per-cluster counts, and each cluster's total purchases."""
    counts = array(
        *[count_if(col("group") == cluster) for cluster in range(num_clusters)]
    )
    per_product = lookup_join(history, assignments, "customer_key", "left").groupBy(
        "product_key"
    )
    products = materialize(
        per_product.agg(counts.alias("buyers"), count("group").alias("all_buyers"))
    )
    return products, list(
        products.agg(
            *[total(col("buyers")[cluster]) for cluster in range(num_clusters)]
        ).first()
    )


def _reassign_clusters(
    history: DataFrame, assignments: DataFrame, num_clusters: int
) -> DataFrame:
    """Assign each customer to the maximum-likelihood cluster for their purchases, and release the old assignments."""
    products, cluster_totals = _count_buyers_per_cluster(
        history, assignments, num_clusters
    )
    shares = [
        (cluster_total + 1) / (sum(cluster_totals) + num_clusters)
        for cluster_total in cluster_totals
    ]

    def log_lift(cluster: int) -> Column:
        lift = (col("buyers")[cluster] / shares[cluster] + PRODUCT_PRIOR) / (
            col("all_buyers") + PRODUCT_PRIOR
        )
        # Fixed-point integers make the sum order-independent, so cluster assignment is deterministic.
        return (log(lift) * 1e6).cast("bigint")

    lifts = products.select(
        "product_key", array(*map(log_lift, range(num_clusters))).alias("lifts")
    )
    scores = array(*[F.sum(col("lifts")[cluster]) for cluster in range(num_clusters)])
    new_assignments = materialize(
        lookup_join(history, lifts, "product_key")
        .groupBy("customer_key")
        .agg(
            (array_position(scores, array_max(scores)) - 1).cast("int").alias("group"),
            count("*").alias("owned"),
        )
    )
    release(assignments, products)
    return new_assignments


def _rank_products(
    history: DataFrame, assignments: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each product's ``score`` and ``rank`` per cluster. The score is its smoothed share of cluster purchases."""
    products, cluster_totals = _count_buyers_per_cluster(
        history, assignments, num_clusters
    )
    overall_share = col("all_buyers") / max(sum(cluster_totals), 1)
    scores = [
        (col("buyers")[cluster] + GROUP_PRIOR * overall_share)
        / (cluster_total + GROUP_PRIOR)
        for cluster, cluster_total in enumerate(cluster_totals)
    ]
    scored = products.select(
        "product_key", posexplode(array(*scores)).alias("group", "score")
    )
    scored = scored.withColumns({"best_first": -col("score"), "products": lit(1)})
    ranked = with_running_aggregates(
        scored, ["group"], ["best_first", "product_key"], ["products"]
    )
    return ranked.select(
        "group", col("running_products").alias("rank"), "product_key", "score"
    )


def _top_unpurchased_products(
    history: DataFrame, assignments: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Return each customer's ``top_k`` highest-ranked unpurchased products.

    For a customer who bought n products, only the cluster's top n + ``top_k`` need to be considered.
    """
    max_rank = col("owned") + top_k
    chunk_starts = sequence(lit(1).cast("bigint"), max_rank, lit(RANKS_PER_ROW))
    ranks = sequence(
        "first_rank", least(max_rank, col("first_rank") + RANKS_PER_ROW - 1)
    )
    rank_chunks = assignments.withColumn(
        "first_rank", explode(chunk_starts)
    ).repartition("customer_key", "first_rank")
    candidates = rank_chunks.withColumn("rank", explode(ranks))

    purchased = lookup_join(history, assignments, "customer_key").join(
        rankings, ["group", "product_key"]
    )
    top_candidates = (
        candidates.join(purchased, ["customer_key", "rank"], "left_anti")
        .withColumn(
            "list_rank",
            row_number().over(Window.partitionBy("customer_key").orderBy("rank")),
        )
        .filter(col("list_rank") <= top_k)
    )
    recommendations = top_candidates.join(rankings, ["group", "rank"])
    return recommendations.select(
        "customer_key", col("list_rank").cast("bigint"), "product_key", "score"
    )
