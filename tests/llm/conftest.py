import pytest


@pytest.fixture(autouse=True)
def few_unmerged_partitions(settings):
    """Keep multiple shuffle partitions even for tiny inputs, so that tests exercise partition boundaries."""
    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
