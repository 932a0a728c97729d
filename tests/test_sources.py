from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from tests import shop
from tests.support import collect_sorted
from tillhouse import Sources
from tillhouse.sources.reader import SourceError
from tillhouse.sources.schemas import SOURCE_SCHEMAS, ORDER_ITEMS, ORDERS, USERS
from tillhouse.sources.writer import write_sources


def test_source_error_names_missing_table_or_column(spark, sources_of, tmp_path):
    with pytest.raises(SourceError, match="raw_orders"):
        Sources(spark, str(tmp_path)).table(ORDERS)
    incomplete_sources = write_sources(
        spark, {ORDERS: sources_of().table(ORDERS).drop("status")}, str(tmp_path)
    )
    with pytest.raises(SourceError, match="raw_orders lacks .* status"):
        incomplete_sources.table(ORDERS)


def test_undeclared_columns_are_read_only_on_request(sources_of):
    sources = sources_of(raw_users=[shop.user(1, latitude=1.5)])
    assert sources.table(USERS).columns == list(SOURCE_SCHEMAS[USERS])
    assert collect_sorted(sources.with_undeclared(USERS), "latitude") == [(1.5,)]


def test_casts_to_declared_schema_and_normalizes_timestamps_to_utc(
    spark, sources_of, tmp_path
):
    dst_overlap_time = datetime(2023, 11, 5, 9, 30, 0, 7, tzinfo=UTC)
    mistyped_columns = {
        "id": lit(1),
        "sale_price": lit(9.99),
        "created_at": lit(dst_overlap_time),
    }
    items_df = (
        sources_of(raw_order_items=[shop.item(1)])
        .table(ORDER_ITEMS)
        .withColumns(mistyped_columns)
    )
    result_df = write_sources(spark, {ORDER_ITEMS: items_df}, str(tmp_path)).table(
        ORDER_ITEMS
    )
    assert dict(result_df.dtypes) == SOURCE_SCHEMAS[ORDER_ITEMS]
    assert collect_sorted(result_df, "sale_price", "created_at") == [
        (Decimal("9.99"), datetime(2023, 11, 5, 9, 30, 0, 7))
    ]


def test_orc_and_catalog_sources_match_parquet(spark, sources_of, tmp_path):
    orders_df = sources_of(**shop.make_clean_tables()).table(ORDERS)
    orders_df.write.orc(f"{tmp_path}/{ORDERS}.orc")
    orders_df.write.saveAsTable(f"default.{ORDERS}")
    assert collect_sorted(
        Sources(spark, str(tmp_path), "orc").table(ORDERS)
    ) == collect_sorted(orders_df)
    assert collect_sorted(
        Sources(spark, "default", "catalog").table(ORDERS)
    ) == collect_sorted(orders_df)
    assert Sources(spark, "default", "catalog").stream(ORDERS).isStreaming


def test_write_sources_does_not_overwrite_existing_table(spark, sources_of):
    sources = sources_of(**shop.make_clean_tables())
    with pytest.raises(AnalysisException, match="already exists"):
        write_sources(spark, {ORDERS: sources.table(ORDERS)}, sources.location)
