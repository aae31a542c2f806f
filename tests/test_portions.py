"""Test that shuffling by batch sub-partition preserves results and needs no extra shuffle on write."""

import pytest

from parcelyard import schemas
from parcelyard.sinks.tables import PartitionedTable
from parcelyard.streaming.jobs import read_parquet_stream
from parcelyard.streaming.labels import late_tracking
from tests.support import configured
from tests.test_plans import NO_AUTO_BROADCAST_CONF, get_physical_plan


@pytest.fixture
def tracked_shuffles(spark, monkeypatch):
    """Record the number of shuffles for each write of tracked orders."""
    shuffle_counts = []
    original_replace = PartitionedTable.replace

    def replace_and_count_shuffles(self, df, covering=None, clustered=False):
        if "trk_number" in df.columns:
            shuffle_counts.append(
                get_physical_plan(df).count("Exchange hashpartitioning")
                + (not clustered)
            )
        original_replace(self, df, covering, clustered)

    monkeypatch.setattr(PartitionedTable, "replace", replace_and_count_shuffles)
    # Disable dynamic partition pruning: its subquery would repeat one join side in the plan string.
    with configured(
        spark,
        {
            "spark.sql.optimizer.dynamicPartitionPruning.enabled": "false",
            **NO_AUTO_BROADCAST_CONF,
        },
    ):
        yield shuffle_counts


def test_late_labels_and_order_lines_are_each_shuffled_once(
    spark, awkward_warehouse, tmp_path, tracked_shuffles
):
    streams = []
    for name, schema in (
        ("label_tracking", schemas.LABEL_TRACKING_SCHEMA),
        ("special_tracking", schemas.SPECIAL_TRACKING_SCHEMA),
    ):
        getattr(awkward_warehouse, name).write.parquet(str(tmp_path / name))
        streams.append(read_parquet_stream(spark, str(tmp_path / name), schema))
    late_tracking(*streams, awkward_warehouse, str(tmp_path / "job")).catch_up()
    assert tracked_shuffles == [1, 2]
