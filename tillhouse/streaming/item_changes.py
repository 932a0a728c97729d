"""Streaming jobs on the order item CDC feed: a live fact table, validation, and late-shipment alerts.

The state store holds the latest change for each item, including deletes. An out-of-order change
therefore cannot overwrite newer data or restore a deleted item.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from tillhouse.functions.dates import utc_literal
from tillhouse.models.catalog import Models
from tillhouse.models.facts import BY_ORDER_MONTH, ITEM_FACT, is_cancelled
from tillhouse.models.staging import stage_order_items
from tillhouse.models.stored import ItemTable
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import (
    distinct_keys,
    flag_existing_keys,
    lookup_join,
    filter_by_key_ranges,
)
from tillhouse.sources.feed import winning_changes
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import ITEM_FEED, ORDERS, PRODUCTS
from tillhouse.storage.changes import Append, Change, Mark, Replace
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import StreamJob, add_to_totals, deduplicate_stream

KEY = "order_item_key"
LIVE_ITEM_FACT = "live_fct_order_items"
CLEAN_CHANGES = "item_feed_clean"
QUARANTINED_CHANGES = "item_feed_quarantine"
VERDICT_COUNTS = "item_feed_verdicts"
SHIPMENT_WATCH = "shipment_watch"
SHIPMENT_ALERTS = "shipment_alerts"


def item_fact_job(sources: Sources, warehouse: Warehouse) -> StreamJob:
    """Build a job that applies upserts and deletes to ``live_fct_order_items``, bootstrapped from the item source.

    The table has the item fact's columns plus each row's latest ``change_id``. Each batch appends its
    items as an increment without reading the existing table.
    """
    fact_table = ItemTable(warehouse, LIVE_ITEM_FACT)
    if fact_table.base not in warehouse:
        initial_df = Models(sources)[ITEM_FACT].withColumn(
            "change_id", lit(None).cast("bigint")
        )
        warehouse.commit(*fact_table.rebuild(initial_df, BY_ORDER_MONTH))

    def plan_batch_changes(batch_df: DataFrame) -> list[Change]:
        upserts_df = Models(sources.reopened()).facts_of(
            batch_df.filter("not is_deleted"), "change_id"
        )
        return [fact_table.load(upserts_df, replaced=batch_df.select(KEY))]

    latest_changes_df = stage_order_items(winning_changes(sources.stream(ITEM_FEED)))
    return StreamJob(LIVE_ITEM_FACT, warehouse, latest_changes_df, plan_batch_changes)


def feed_quality_job(sources: Sources, warehouse: Warehouse) -> StreamJob:
    """Build a job that deduplicates and validates the change feed.

    Valid changes go to ``item_feed_clean``, and invalid ones go to ``item_feed_quarantine`` with their verdict.
    ``item_feed_verdicts`` counts distinct changes and total delivered rows per ``batch_no`` and verdict.
    """

    def plan_batch_changes(batch_df: DataFrame) -> list[Change]:
        validated_df = materialize(
            _with_validation_verdict(batch_df, sources.reopened())
        )
        deduplicated_df = validated_df.filter("is_first").drop("is_first")
        is_valid = col("verdict").isin("ok", "deletion")
        counts_df = validated_df.groupBy("batch_no", "verdict").agg(
            count_if("is_first").alias("changes"),
            count_if(~col("is_first")).alias("deliveries"),
        )
        return [
            Append(
                CLEAN_CHANGES,
                deduplicated_df.filter(is_valid).drop("verdict"),
                "batch_no",
            ),
            Append(QUARANTINED_CHANGES, deduplicated_df.filter(~is_valid), "batch_no"),
            add_to_totals(
                warehouse, VERDICT_COUNTS, counts_df, ["batch_no", "verdict"]
            ),
        ]

    feed_df = sources.stream(ITEM_FEED)
    flagged_streams = [
        feed_df.withColumn("is_first", lit(False)),
        deduplicate_stream(feed_df).withColumn("is_first", lit(True)),
    ]
    return StreamJob(
        VERDICT_COUNTS, warehouse, union_all(flagged_streams), plan_batch_changes
    )


def _with_validation_verdict(changes_df: DataFrame, sources: Sources) -> DataFrame:
    def get_referenced_keys(table: str, column: str, join_key: str) -> DataFrame:
        candidate_keys_df = filter_by_key_ranges(
            sources.table(table).select(col(column).alias(join_key)),
            changes_df,
            join_key,
        )
        return lookup_join(
            candidate_keys_df,
            distinct_keys(changes_df, join_key),
            join_key,
            "left_semi",
        ).distinct()

    flagged_df = flag_existing_keys(
        changes_df, get_referenced_keys(ORDERS, "order_id", "order_id"), "has_order"
    )
    flagged_df = flag_existing_keys(
        flagged_df, get_referenced_keys(PRODUCTS, "id", "product_id"), "has_product"
    )
    verdict = (
        when(col("is_deleted"), "deletion")
        .when(isnull("order_id") | isnull("user_id") | isnull("product_id"), "null_key")
        .when(~col("has_order"), "unknown_order")
        .when(~col("has_product"), "unknown_product")
        .when(isnull("sale_price"), "null_price")
        .otherwise("ok")
    )
    return flagged_df.select(*changes_df.columns, verdict.alias("verdict"))


def late_shipment_job(
    sources: Sources, warehouse: Warehouse, limit: timedelta = timedelta(hours=72)
) -> StreamJob:
    """Build a job that alerts on items not shipped within ``limit``. Read the alerts with :func:`current_alerts`.

    Deadlines are compared with the high-water mark of ``changed_at``. Unshipped items that aren't due yet are
    stored in ``shipment_watch`` and rechecked every batch, so they can become overdue without another change.
    """
    marker_name = f"{SHIPMENT_WATCH}.clock"
    alerts_table = ItemTable(warehouse, SHIPMENT_ALERTS)

    def plan_batch_changes(batch_df: DataFrame) -> list[Change]:
        (max_changed_at,) = batch_df.agg(F.max("last_changed_at")).first()
        high_water_mark = datetime.fromisoformat(
            warehouse.mark(marker_name, datetime.min.isoformat())
        )
        high_water_mark = max(high_water_mark, max_changed_at or high_water_mark)

        changed_keys_df = batch_df.select(KEY)
        deadline = col("item_created_at") + limit
        is_at_risk = deadline.isNotNull() & (
            isnull("shipped_at") | (col("shipped_at") > deadline)
        )
        at_risk_df = batch_df.filter(
            ~col("is_deleted") & ~is_cancelled() & is_at_risk
        ).select(
            KEY,
            "order_key",
            "item_created_at",
            deadline.alias("deadline_at"),
            "shipped_at",
        )
        if SHIPMENT_WATCH in warehouse:
            at_risk_df = at_risk_df.unionByName(
                lookup_join(
                    warehouse.read(SHIPMENT_WATCH), changed_keys_df, KEY, "left_anti"
                )
            )

        is_overdue = utc_literal(high_water_mark) > col("deadline_at")
        alert = when(isnotnull("shipped_at"), "shipped_late").when(
            is_overdue, "overdue"
        )
        alerts_df = at_risk_df.withColumn("alert", alert).dropna(subset="alert")
        pending_df = at_risk_df.filter(alert.isNull())
        writes = (
            [alerts_table.load(alerts_df, replaced=changed_keys_df)]
            if alerts_table.base in warehouse
            else alerts_table.rebuild(alerts_df)
        )
        return [
            *writes,
            Replace(SHIPMENT_WATCH, pending_df),
            Mark(marker_name, high_water_mark.isoformat()),
        ]

    feed_df = stage_order_items(sources.stream(ITEM_FEED))
    state = struct(
        "order_key", "item_created_at", "shipped_at", "item_status", "is_deleted"
    )
    latest_state_df = feed_df.groupBy(KEY).agg(
        max_by(state, "change_id").alias("state"),
        F.max("changed_at").alias("last_changed_at"),
    )
    return StreamJob(
        SHIPMENT_WATCH,
        warehouse,
        latest_state_df.select(KEY, "state.*", "last_changed_at"),
        plan_batch_changes,
    )


def current_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the order items currently flagged as ``shipped_late`` or ``overdue``."""
    return ItemTable(warehouse, SHIPMENT_ALERTS).read()
