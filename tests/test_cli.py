import pytest

from tests import shop
from tests.support import collect_sorted
from tillhouse import StoredModels, Warehouse
from tillhouse.cli import main


@pytest.fixture
def run(sources_of, tmp_path):
    def run_cli(tables, *args, stored=True):
        root_args = ["--root", str(tmp_path)] if stored else []
        return main([*args, "--sources", sources_of(**tables).location, *root_args])

    return run_cli


def test_exit_code_reflects_check_results(run, capsys):
    assert run(shop.make_clean_tables(), "audit") == 2
    assert "has no table fct_order_items" in capsys.readouterr().err
    assert run(shop.make_clean_tables(), "build", "--run-at", "2024-03-01") == 0
    assert "run\tbuild\t0\tTrue" in capsys.readouterr().out
    assert run(shop.make_clean_tables(), "verify") == 0
    assert run(shop.flawed(), "audit") == 1
    assert (
        run(shop.flawed(), "test", "stg_products", "stg_customers", stored=False) == 0
    )
    assert run(shop.flawed(), "test", "stg_orders", stored=False) == 1
    assert run(shop.make_clean_tables(), "freshness", "2030-01-01", stored=False) == 1


def test_maintenance_commands_share_one_environment(spark, run, tmp_path, capsys):
    tables = shop.make_clean_tables() | {
        "order_item_feed": [shop.change(1, 1, shop.item(9, created_at="2024-01-06"))]
    }
    assert run(tables, "load-items") == 0
    assert run(tables, "backfill", "2024-01-01", "2024-01-31", "--apply-feed") == 0
    assert run(tables, "snapshot", "--run-at", "2024-03-01") == 0
    assert run(tables, "upkeep", "1") == 0
    assert run(tables, "stream", "feed-quality") == 0
    assert (
        main(
            [
                "sql",
                "select sum(sale_price) from fct_order_items",
                "--root",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert "200.00" in capsys.readouterr().out
    assert main(["dictionary", "--root", str(tmp_path)]) == 0
    assert "fct_order_items\torder_item_key\t1\tbigint\tTrue" in capsys.readouterr().out

    warehouse = Warehouse(spark, str(tmp_path))
    assert collect_sorted(
        StoredModels(warehouse)["fct_order_items"], "order_item_key"
    ) == [(1,), (2,), (3,), (9,)]
    assert {"snap_products", "category_totals", "item_feed_clean"} <= set(
        warehouse.tables()
    )


def test_report_and_metrics_commands_write_all_rows(spark, run, tmp_path):
    run(
        shop.make_clean_tables(),
        "report",
        "daily_revenue_trend",
        "--output",
        f"{tmp_path}/trend",
    )
    assert spark.read.parquet(f"{tmp_path}/trend").count() == 37

    metrics_args = [
        "metrics",
        "units_sold",
        "--by",
        "category",
        "--where",
        "country",
        "US",
    ]
    run(
        shop.make_clean_tables(),
        *metrics_args,
        "--output",
        f"{tmp_path}/units",
        stored=False,
    )
    assert collect_sorted(spark.read.parquet(f"{tmp_path}/units")) == [
        ("Jeans", 1),
        ("Socks", 1),
    ]
