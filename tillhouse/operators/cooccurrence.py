"""Exact item co-occurrence for baskets of any size. The input is distinct ``(basket, item)`` rows.

Enumerating every pair in a basket is quadratic, and one wholesale order can hold much of the catalog.
So pairs are never generated for an item's largest basket: a single lookup checks membership there.
The other baskets emit a pair at most once each, and a large one is split into blocks so that each
pair of blocks can run in its own task. PageRank never enumerates the pairs of large baskets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import flag_existing_keys, lookup_join
from tillhouse.storage.scratch import advance, materialize

BLOCK_ITEMS = 100
ITERATIONS_PER_WRITE = 5
LINKS_PER_ROW = 1000


def repeated_pairs(basket_items: DataFrame, block_size: int = BLOCK_ITEMS) -> DataFrame:
    """Return the item pairs ``a < b`` that share at least two baskets, with that count as ``weight``.

    The smaller of two shared baskets is neither item's largest, so every such pair is a candidate.
    """
    with_largest = _with_largest_basket(basket_items)
    pairs = _count_candidate_pairs(
        materialize(
            with_largest.filter("basket != widest.basket").withColumn(
                "is_needed", lit(True)
            )
        ),
        block_size,
    )
    weight = col("listings") + col("shares_widest").cast("int")
    frequent_pairs = _flag_shared_largest_basket(pairs, basket_items).filter(
        weight >= 2
    )
    item_cols = ("one.item", "other.item")
    return frequent_pairs.select(
        least(*item_cols).alias("a"),
        greatest(*item_cols).alias("b"),
        weight.alias("weight"),
    )


def neighbour_counts(
    basket_items: DataFrame, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Count the distinct ``neighbours`` of each ``item`` that shares a basket with another.

    Neighbours are the other items in its largest basket, plus those it co-occurs with only elsewhere. Items with
    the same set of baskets (by 128-bit hash) have the same count, so it is computed for one representative.
    """
    hash_halves = [
        bit_xor(xxhash64("basket", lit(seed))).alias(f"half_{seed}") for seed in (1, 2)
    ]
    signatures = basket_items.groupBy("item").agg(struct(*hash_halves).alias("baskets"))
    representatives = materialize(
        signatures.groupBy("baskets").agg(
            F.min("item").alias("item"), count("*").alias("twins")
        )
    )
    with_largest = lookup_join(
        _with_largest_basket(basket_items), representatives.drop("baskets"), "item"
    )
    with_largest = materialize(
        with_largest.withColumn("is_needed", col("basket") != col("widest.basket"))
    )

    contributions_expr = """stack(2,
        one.item, if(shares_widest, 0, other.twins),
        other.item, if(one.widest = other.widest, 0, one.twins)) as (item, neighbours)"""
    outside_largest = _flag_shared_largest_basket(
        _count_candidate_pairs(with_largest, block_size, "twins"), basket_items
    ).selectExpr(contributions_expr)
    in_largest = with_largest.filter("not is_needed").selectExpr(
        "item", "widest.width - 1 as neighbours"
    )
    counts = (
        union_all([outside_largest, in_largest])
        .groupBy("item")
        .agg(F.sum("neighbours").alias("neighbours"))
    )
    per_signature = (
        counts.filter("neighbours > 0")
        .join(representatives, "item")
        .select("baskets", "neighbours")
    )
    return lookup_join(signatures, per_signature, "baskets").drop("baskets")


def _basket_sizes(basket_items: DataFrame) -> DataFrame:
    return basket_items.groupBy("basket").agg(count("*").alias("width"))


def _with_largest_basket(basket_items: DataFrame) -> DataFrame:
    """Add each item's largest basket as ``widest``, a struct that sorts by basket size and then by id."""
    with_sizes = lookup_join(basket_items, _basket_sizes(basket_items), "basket")
    return lookup_join(
        basket_items,
        with_sizes.groupBy("item").agg(
            F.max(struct("width", "basket")).alias("widest")
        ),
        "item",
    )


def _count_candidate_pairs(
    basket_items: DataFrame, block_size: int, *extra_cols: str
) -> DataFrame:
    """Count the baskets that emit each distinct pair. ``one`` is the item whose largest basket is smaller."""
    members = basket_items.withColumn("member", struct("widest", "item", *extra_cols))
    return (
        pairs_in_baskets(members, block_size)
        .groupBy("one", "other")
        .agg(count("*").alias("listings"))
    )


def pairs_in_baskets(df: DataFrame, block_size: int) -> DataFrame:
    """Emit, once per ``basket``, each ``member`` pair ``one < other`` in which at least one has ``is_needed`` set."""
    block_counts = df.groupBy("basket").agg(
        ceil(count_if("is_needed") / block_size).alias("needed"),
        ceil(count_if(~col("is_needed")) / block_size).alias("others"),
    )
    # Members with is_needed get non-negative block ids; the rest get negative ids.
    member_hash = xxhash64("member")
    is_needed = col("is_needed")
    block_id = when(is_needed, pmod(member_hash, "needed")).otherwise(
        -1 - pmod(member_hash, "others")
    )
    partner_blocks = sequence(
        when(is_needed, -col("others")).otherwise(0), col("needed") - 1
    )
    replicated = (
        lookup_join(df, block_counts.filter("needed > 0"), "basket")
        .select(
            "basket",
            "member",
            block_id.alias("own"),
            explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {"low": least("own", "partner"), "high": greatest("own", "partner")}
        )
    )
    # Set the partition count explicitly, or AQE would coalesce partitions that are small before the explode.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    member_lists = [
        collect_list(when(col("own") == col(side), col("member")))
        for side in ("low", "high")
    ]
    block_pairs = replicated.repartition(
        num_partitions, "basket", "low", "high"
    ).groupBy("basket", "low", "high")
    return (
        block_pairs.agg(member_lists[0].alias("lefts"), member_lists[1].alias("rights"))
        .withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
        .filter("low < high or left < right")
        .select(
            least("left", "right").alias("one"),
            greatest("left", "right").alias("other"),
        )
    )


def _flag_shared_largest_basket(pairs: DataFrame, basket_items: DataFrame) -> DataFrame:
    """Flag whether ``other`` is in the largest basket of ``one``. No larger basket can contain both."""
    keyed_pairs = pairs.withColumn(
        "membership", struct("one.widest.basket", "other.item")
    )
    return flag_existing_keys(
        keyed_pairs,
        basket_items.select(struct("basket", "item").alias("membership")),
        "shares_widest",
    )


def page_rank(
    basket_items: DataFrame,
    iterations: int,
    damping: float,
    block_size: int = BLOCK_ITEMS,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``item`` with a neighbour, starting from uniform scores.

    A basket larger than ``block_size`` acts as a hub node: each member contributes once and receives the
    basket's total minus its own contribution. An iteration is therefore linear in the number of input rows.
    """
    links = materialize(
        _to_adjacency_lists(_build_transition_edges(basket_items, block_size))
    )
    items = links.select("item").distinct()
    payouts = None
    if not links.filter("via_basket").isEmpty():
        basket_routes = links.filter("via_basket").selectExpr(
            "item", "explode(targets) as target", "true as is_pooled"
        )
        direct_routes = items.selectExpr("item", "item as target", "false as is_pooled")
        payouts = materialize(union_all([basket_routes, direct_routes]))

    uniform_score = 1 / max(items.count(), 1)
    scores = checkpoint = items.withColumn("score", lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_WRITE == 0:
            scores = checkpoint = advance(checkpoint, scores)
        inflows = (
            _flows(links, scores, payouts)
            .groupBy("item")
            .agg(F.sum("flow").alias("flow"))
        )
        scores = inflows.select(
            "item",
            ((1 - damping) * uniform_score + damping * col("flow")).alias("score"),
        )
    return scores


def _build_transition_edges(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Compute the ``share`` of an ``item``'s score sent to each ``target``: an item, or a basket if ``via_basket``."""
    large_baskets = _basket_sizes(basket_items).filter(col("width") > block_size)
    small_basket_items = lookup_join(basket_items, large_baskets, "basket", "left_anti")
    item_lists = small_basket_items.groupBy("basket").agg(
        collect_list("item").alias("all")
    )
    pairs = (
        item_lists.withColumn("item", explode("all"))
        .withColumn("target", explode("all"))
        .filter("item < target")
    )
    direct_edges = pairs.groupBy("item", "target").agg(count("*").alias("weight"))
    bidirectional_expr = "stack(2, item, target, target, item) as (item, target)"
    large_basket_items = lookup_join(basket_items, large_baskets, "basket")
    links = union_all(
        [
            direct_edges.selectExpr(
                bidirectional_expr,
                "weight",
                "weight as strength",
                "false as via_basket",
            ),
            large_basket_items.selectExpr(
                "item",
                "basket as target",
                "1 as weight",
                "width - 1 as strength",
                "true as via_basket",
            ),
            large_basket_items.selectExpr(
                "item", "item as target", "-1 as weight", "false as via_basket"
            ),
        ]
    )
    node_stats = links.groupBy("item").agg(
        F.sum("strength").alias("total_strength"), count("*").alias("degree")
    )
    share = (col("weight") / col("total_strength")).alias("share")
    return lookup_join(links, node_stats, "item").select(
        "item", "degree", "target", "via_basket", share
    )


def _to_adjacency_lists(links: DataFrame) -> DataFrame:
    """Group edges into bounded ``targets`` and ``shares`` arrays, so each iteration sorts and joins fewer rows."""
    bucket = pmod(xxhash64("target"), ceil(col("degree") / LINKS_PER_ROW))
    adjacency = links.groupBy("item", "via_basket", bucket).agg(
        collect_list(struct("target", "share")).alias("links")
    )
    return adjacency.selectExpr(
        "item", "via_basket", "links.target as targets", "links.share as shares"
    )


def _flows(links: DataFrame, scores: DataFrame, payouts: DataFrame | None) -> DataFrame:
    """Return the score contributions (``flow``) that each ``item`` receives in one iteration."""
    scored_edges = lookup_join(links, scores, "item").select(
        "*", posexplode("targets").alias("at", "target")
    )
    contributions = scored_edges.selectExpr(
        "target", "via_basket", "score * shares[at] as flow"
    )
    if payouts is None:
        return contributions.selectExpr("target as item", "flow")
    target_totals = contributions.groupBy("target", "via_basket").agg(
        F.sum("flow").alias("flow")
    )
    return lookup_join(
        payouts,
        target_totals,
        "target",
        condition=col("is_pooled") == col("via_basket"),
    )
