import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import get_physical_plan, collect_sorted
from tillhouse.llm.execution import group_by_slice, compute_slice_count


@pytest.mark.parametrize(("amount", "slices"), [(0, 3), (30, 3), (31, 6), (1_000, 102)])
def test_slice_count_respects_size_limit_and_is_multiple_of_partition_count(
    spark, amount, slices
):
    assert compute_slice_count(spark, amount, per_slice=10) == slices


def test_slices_are_evenly_partitioned_in_one_shuffle(spark):
    df = spark.range(60, numPartitions=2).selectExpr("int(id % 6) as slice")
    first_rows_df = group_by_slice(df).applyInArrow(
        lambda group: group.slice(0, 1), "slice int"
    )
    assert get_physical_plan(first_rows_df).count("Exchange") == 1
    assert collect_sorted(first_rows_df.select("slice", spark_partition_id())) == [
        (slice_id, slice_id % 3) for slice_id in range(6)
    ]
