"""Upsert a batch into any stored table."""

from pyspark.sql import DataFrame

from tillhouse.operators.merge import upsert
from tillhouse.storage.changes import Replace
from tillhouse.storage.scratch import materialize, scratch_scope
from tillhouse.storage.warehouse import Warehouse


def merge_into(warehouse: Warehouse, table: str, batch: DataFrame, key: str) -> None:
    """Upsert a batch into an unpartitioned table, recording each row's ``merge_action``.

    A batch with null or duplicate keys is rejected, and the table is left unchanged.
    """
    with scratch_scope():
        warehouse.commit(
            Replace(table, upsert(warehouse.read(table), materialize(batch), key))
        )
