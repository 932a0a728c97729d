"""Incrementally update product history from the stream of catalog extracts."""

from pyspark.sql import DataFrame

from tillhouse.models.snapshots import PRODUCT_HISTORY
from tillhouse.models.staging import stage_products
from tillhouse.operators.history import HistorySpec
from tillhouse.plans.snapshot import plan_extract_changes, get_extract_times
from tillhouse.sources.reader import Sources
from tillhouse.sources.schemas import PRODUCT_EXTRACTS
from tillhouse.storage.changes import Change
from tillhouse.storage.warehouse import Warehouse
from tillhouse.streaming.runner import StreamJob


def product_history_job(
    sources: Sources, warehouse: Warehouse, history: HistorySpec = PRODUCT_HISTORY
) -> StreamJob:
    """Build a job that applies each new extract to the history table, with the same result as scheduled snapshots.

    Extracts must arrive complete and in order. A micro-batch may contain any number of them. Rows that arrive
    after their extract was committed are quarantined in ``<table>_late``, and an out-of-order extract is an error.
    """

    def plan_batch_changes(extracts_df: DataFrame) -> list[Change]:
        return plan_extract_changes(
            warehouse, history, extracts_df, get_extract_times(extracts_df)
        )

    return StreamJob(
        history.table,
        warehouse,
        stage_products(sources.stream(PRODUCT_EXTRACTS)),
        plan_batch_changes,
    )
