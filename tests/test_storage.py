from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.support import get_physical_plan, collect_sorted
from tillhouse import StoredModels, Warehouse
from tillhouse.models.stored import ITEM_KEY, ItemTable
from tillhouse.operators.frames import create_local_df
from tillhouse.storage import tables
from tillhouse.storage.changes import Append, Drop, Mark, Replace
from tillhouse.storage.files import Folder
from tillhouse.storage.scratch import (
    advance,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from tillhouse.storage.warehouse import ConcurrentChangeError, MissingTableError


@pytest.fixture
def frame(spark):
    return lambda *rows: create_local_df(spark, rows, "key bigint, value string")


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, str(Path(warehouse.location).parent))


def test_reads_are_snapshot_isolated(warehouse, frame):
    warehouse.commit(Replace("t", frame((1, "old"))))
    snapshot_df = warehouse.read("t")
    other_reader = reopen_warehouse(warehouse)
    assert other_reader.tables() == ["t"]
    warehouse.commit(
        Replace("t", snapshot_df.withColumn("value", lit("new"))), Mark("run", 2)
    )
    assert collect_sorted(snapshot_df) == [(1, "old")]
    assert (collect_sorted(other_reader.read("t")), other_reader.mark("run")) == (
        [(1, "new")],
        2,
    )


def test_failed_write_commits_nothing(warehouse, frame):
    warehouse.commit(Replace("t", frame((1, "old"))))
    failing_df = frame((2, "x")).filter(
        assert_true(col("key") < 0, "disk full").isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        warehouse.commit(
            Replace("t", frame((1, "new"))), Replace("u", failing_df), Mark("run", 1)
        )
    assert collect_sorted(reopen_warehouse(warehouse).read("t")) == [(1, "old")]
    assert warehouse.mark("run") is None
    with pytest.raises(MissingTableError):
        warehouse.read("u")


def test_conflicting_concurrent_write_is_rejected(warehouse, frame, monkeypatch):
    original_write = tables.TableFiles.write

    def write_after_concurrent_commit(*args):
        monkeypatch.undo()
        reopen_warehouse(warehouse).commit(Append("t", frame((1, "first"))))
        return original_write(*args)

    monkeypatch.setattr(tables.TableFiles, "write", write_after_concurrent_commit)
    with pytest.raises(ConcurrentChangeError):
        warehouse.commit(Append("t", frame((2, "second"))))
    assert collect_sorted(warehouse.read("t")) == [(1, "first")]


def test_dropping_partitions_does_not_rewrite_other_partitions(warehouse, frame):
    warehouse.commit(Replace("t", frame((1, "a"), (2, "b"), (3, "c")), "value"))
    original_partition = warehouse.partitions("t")["a"]
    warehouse.commit(Append("t", frame((4, "b")), "value", dropping=["b", "c"]))
    assert collect_sorted(warehouse.read("t")) == [(1, "a"), (4, "b")]
    assert collect_sorted(warehouse.read("t", ["b", "c"])) == [(4, "b")]
    assert warehouse.partitions("t")["a"] == original_partition


def test_incremental_loads_upsert_delete_and_reinsert_items_and_rebuild_compacts_them(
    warehouse, frame
):
    def make_items(*rows):
        return frame(*rows).withColumnRenamed("key", ITEM_KEY)

    table = ItemTable(warehouse, "t")
    warehouse.commit(
        *table.rebuild(make_items((1, "a"), (1, "a"), (2, "a"), (3, "a")), "value")
    )
    warehouse.commit(table.load(make_items((1, "b"), (4, "b"), (4, "c"))))
    warehouse.commit(
        table.load(make_items(), replaced=make_items((1, ""), (2, "")).select(ITEM_KEY))
    )
    warehouse.commit(table.load(make_items((2, "c"))))
    expected = [(2, "c"), (3, "a"), (4, "b"), (4, "c")]
    assert collect_sorted(StoredModels(reopen_warehouse(warehouse))["t"]) == expected

    warehouse.commit(*table.rebuild(table.read()))
    assert collect_sorted(table.read()) == expected
    assert warehouse.tables() == [table.base] and "Join" not in get_physical_plan(
        table.read()
    )


def test_append_rejects_schema_mismatch_and_multiple_changes_per_table(
    warehouse, frame
):
    warehouse.commit(Replace("t", frame((1, "a"))))
    with pytest.raises(ValueError, match="holds"):
        warehouse.commit(Append("t", frame((1, "a")).drop("value")))
    with pytest.raises(ValueError, match="one change per table"):
        warehouse.commit(Append("t", frame()), Append("t", frame()))


def test_dropped_table_stays_readable_for_existing_readers(warehouse, frame):
    warehouse.commit(Replace("t", frame((1, "a"))))
    snapshot_df = warehouse.read("t")
    warehouse.commit(Drop("t"))
    assert "t" not in warehouse and collect_sorted(snapshot_df) == [(1, "a")]


def test_advance_deletes_previous_iteration_state(frame):
    initial_df = frame((1, "a"))
    first_state = advance(initial_df, initial_df)
    first_file = Path(urlparse(first_state.inputFiles()[0]).path)
    assert collect_sorted(
        advance(first_state, first_state.withColumn("key", col("key") + 1))
    ) == [(2, "a")]
    assert not first_file.exists()


def test_manifest_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create("1.json", "première".encode())
    with pytest.raises(FileExistsError):
        folder.create("1.json", b"second")
    assert folder.read_text("1.json") == "première"


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark, frame):
    unscoped_dir = Path(urlparse(create_scratch_folder(spark)).path)
    with scratch_scope():
        scoped_file = Path(urlparse(materialize(frame((1, "a"))).inputFiles()[0]).path)
        assert (
            scoped_file.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and scoped_file.exists()
        )
    assert unscoped_dir.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=context
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///scratch"
