"""Streaming job tests.

Each step writes an input file, recreates the job to simulate a restart, and processes all available data.
"""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from parcelyard import schemas
from parcelyard.sinks.tables import PartitionedTable
from parcelyard.streaming import labels, orders
from parcelyard.streaming.jobs import read_parquet_stream
from tests.support import (
    MONDAY,
    BASE_TIME,
    TUESDAY,
    to_multiset,
    get_file_mtimes,
    make_df,
    label_rows,
    sheet_rows,
    make_warehouse,
    values,
)

LATER_TIME = BASE_TIME + timedelta(days=30)


class StreamingFileSource:
    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = str(folder)
        self.stream = read_parquet_stream(spark, self.folder, schema)

    def land(self, df):
        df.coalesce(1).write.mode("append").parquet(self.folder)


@pytest.fixture
def sheets(spark, tmp_path):
    return StreamingFileSource(spark, tmp_path / "sheets", schemas.ORDER_LINES_SCHEMA)


@pytest.fixture
def feed(spark, tmp_path):
    return StreamingFileSource(spark, tmp_path / "feed", schemas.LABEL_TRACKING_SCHEMA)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def process_and_read(job):
    job.catch_up()
    return job.read()


def inject_failure_after_write(job, table_name, monkeypatch):
    """Run the job and fail it after it writes the given table, before the checkpoint is committed."""
    original_replace = PartitionedTable.replace

    def replace_then_fail(table, rows):
        original_replace(table, rows)
        if table.path.endswith(table_name):
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(PartitionedTable, "replace", replace_then_fail)
        job.catch_up()


def test_each_sheet_is_routed_by_its_own_broker_column(spark, sheets, folder):
    warehouse = make_warehouse(spark)
    brush_order = {"merchant": "Alder", "sku": "BRUSH"}
    sheets.land(sheet_rows(spark, brush_order | {"has_broker_column": True}))
    process_and_read(orders.route_orders(sheets.stream, warehouse, folder))
    sheets.land(
        sheet_rows(
            spark, brush_order, dict.fromkeys(schemas.SHEET_COLUMNS), first_row_id=2
        )
    )
    routed_df = process_and_read(orders.route_orders(sheets.stream, warehouse, folder))
    assert values(routed_df, "lane") == ["default", "special"]


def test_duplicate_alert_fires_on_second_occurrence_and_updates_count(
    spark, sheets, folder, monkeypatch
):
    sheets.land(
        sheet_rows(
            spark, {"order_id": "a"}, {"order_id": ""}, *[{"order_id": None}] * 2
        )
    )
    alerts_df = process_and_read(orders.duplicate_alerts(sheets.stream, folder))
    assert to_multiset(alerts_df) == to_multiset([(MONDAY, "", True, 2, 3, 4)])

    second_batch = [
        {"order_id": "a"},
        {"order_id": None},
        {"order_id": "", "batch_date": TUESDAY},
    ]
    sheets.land(sheet_rows(spark, *second_batch, first_row_id=5))
    inject_failure_after_write(
        orders.duplicate_alerts(sheets.stream, folder), "alerts", monkeypatch
    )
    alerts_df = process_and_read(orders.duplicate_alerts(sheets.stream, folder))
    assert to_multiset(alerts_df) == to_multiset(
        [(MONDAY, "", True, 3, 3, 6), (MONDAY, "a", False, 2, 1, 5)]
    )


def test_arbitrarily_late_data_updates_demand_windows(spark, sheets, folder):
    warehouse = make_warehouse(spark)
    sheets.land(
        sheet_rows(
            spark, {"order_time": "2024/01/02 06:00"}, {"order_time": "2025-01-01"}
        )
    )
    process_and_read(orders.sku_demand(sheets.stream, warehouse, folder))
    sheets.land(sheet_rows(spark, {"order_time": "2024/01/02 05:59", "quantity": "5"}))
    demand_df = process_and_read(orders.sku_demand(sheets.stream, warehouse, folder))
    windows = values(demand_df, "window_start", "units", by="window_start")
    first_window_start = datetime(2024, 1, 1, 6)
    assert windows[:5] == [
        (first_window_start + timedelta(hours=6 * n), units)
        for n, units in enumerate([5, 6, 6, 6, 1])
    ]


def test_orders_appear_immediately_and_join_late_labels_from_both_feeds(
    spark, feed, folder, tmp_path, monkeypatch
):
    special_feed = StreamingFileSource(
        spark, tmp_path / "special", schemas.SPECIAL_TRACKING_SCHEMA
    )
    warehouse = make_warehouse(
        spark, order_lines=sheet_rows(spark, {}, {"batch_date": TUESDAY})
    )

    def make_job():
        return labels.late_tracking(feed.stream, special_feed.stream, warehouse, folder)

    assert values(make_job().read(), "trk_number") == [None, None]
    feed.land(label_rows(spark, {}))
    inject_failure_after_write(make_job(), "labels", monkeypatch)
    special_feed.land(
        make_df(
            spark,
            schemas.SPECIAL_TRACKING_SCHEMA,
            [("order-1", "BRUSH", "S1", MONDAY, None, LATER_TIME)],
        )
    )
    tracked_df = process_and_read(make_job()).select("row_id", "trk_number", "cost")
    assert to_multiset(tracked_df) == to_multiset(
        [(1, "label-1", 8), (1, "S1", 1.5), (2, None, None)]
    )


def test_order_label_pair_is_stored_once_regardless_of_arrival_order(
    spark, sheets, feed, folder, monkeypatch
):
    def make_job():
        return labels.order_label_pairs(sheets.stream, feed.stream, folder)

    time_offset = timedelta(seconds=1.5)
    sheets.land(sheet_rows(spark, {}))
    feed.land(
        label_rows(spark, {"received_at": BASE_TIME - time_offset}, first_row_id=2)
    )
    assert process_and_read(make_job()).isEmpty()
    sheets.land(sheet_rows(spark, {}, first_row_id=2))
    feed.land(label_rows(spark, {"received_at": BASE_TIME + time_offset}))
    inject_failure_after_write(make_job(), "pairs", monkeypatch)
    assert values(process_and_read(make_job()), "feed_row_id", "wait_seconds") == [
        (1, 1),
        (2, -1),
    ]


def test_newer_label_record_retracts_previous_spend(spark, feed, folder, monkeypatch):
    feed.land(label_rows(spark, {"carrier": "UPS"}, {}))
    spend_df = process_and_read(labels.label_spend(feed.stream, folder))
    assert to_multiset(spend_df) == to_multiset(
        [(MONDAY, "UPS", 1, 800, 0), (MONDAY, "USPS", 1, 800, 0)]
    )

    refund = {
        "status": "Refunded",
        "carrier": None,
        "batch_date": TUESDAY,
        "received_at": LATER_TIME,
    }
    feed.land(
        label_rows(spark, refund, {"cost": 99, "received_at": datetime(2024, 1, 1)})
    )
    inject_failure_after_write(
        labels.label_spend(feed.stream, folder), "labels", monkeypatch
    )
    spend_df = process_and_read(labels.label_spend(feed.stream, folder))
    assert to_multiset(spend_df) == to_multiset(
        [(TUESDAY, "unknown", 0, 0, 1), (MONDAY, "USPS", 1, 800, 0)]
    )


def test_manifest_progress_counts_each_file_once(spark, feed, folder):
    def make_job():
        return labels.manifest_progress(
            feed.stream, make_warehouse(spark).manifests, folder
        )

    assert to_multiset(make_job().read()) == to_multiset([(MONDAY, 1, 0, 1, 0, None)])
    feed.land(label_rows(spark, {}))
    process_and_read(make_job())
    feed.land(
        label_rows(
            spark, {}, {"file_name": "reply (1).xlsx", "received_at": LATER_TIME}
        )
    )
    assert to_multiset(process_and_read(make_job())) == to_multiset(
        [(MONDAY, 1, 1, 0, 1, BASE_TIME)]
    )


@pytest.mark.parametrize(
    "name", ["duplicate_alerts", "label_spend", "manifest_progress"]
)
def test_micro_batch_preserves_other_partitions_and_uses_no_state_store(
    spark, sheets, feed, folder, name
):
    manifests_df = make_warehouse(spark).manifests
    source, make_rows, make_job = {
        "duplicate_alerts": (sheets, sheet_rows, orders.duplicate_alerts),
        "label_spend": (feed, label_rows, labels.label_spend),
        "manifest_progress": (
            feed,
            label_rows,
            lambda stream, output_dir: labels.manifest_progress(
                stream, manifests_df, output_dir
            ),
        ),
    }[name]

    def get_partition_mtimes(day):
        return {
            path: mtime
            for path, mtime in get_file_mtimes(Path(folder)).items()
            if f"={day}" in str(path)
        }

    source.land(make_rows(spark, *[{"order_id": "a"}] * 2))
    make_job(source.stream, folder).catch_up()
    monday_mtimes = get_partition_mtimes(MONDAY)
    source.land(
        make_rows(
            spark, *[{"order_id": "a", "batch_date": TUESDAY}] * 2, first_row_id=3
        )
    )
    make_job(source.stream, folder).catch_up()
    assert (
        get_partition_mtimes(TUESDAY)
        and get_partition_mtimes(MONDAY) == monday_mtimes != {}
    )
    assert not Path(folder, "checkpoint/state").exists()
