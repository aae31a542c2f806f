"""Evaluate the models on the last week of data, which is held out from training."""

import math
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from parcelyard.models.forecast import forecast_units
from parcelyard.models.predictor import Predictor
from parcelyard.queries import predictions
from parcelyard.queries.demand import forecast_sku_units
from parcelyard.queries.orders import FILLED_ROWS_SQL
from parcelyard.queries.routing import in_list_sql
from parcelyard.queries.totals import UNITS_BY_SKU_SQL
from tests.support import MONDAY, to_multiset, make_df, run_sql, values

LAST_WEEK_FILTER = "batch_date > (SELECT max(batch_date) FROM {}) - 7"
LAST_LABELS = LAST_WEEK_FILTER.format("label_tracking")
LAST_ORDERS = LAST_WEEK_FILTER.format("order_lines")


def compute_roc_auc(rows):
    positive_scores = np.array(
        [score for _, is_positive, score in rows if is_positive]
    )[:, None]
    negative_scores = np.array(
        [score for _, is_positive, score in rows if not is_positive]
    )
    return (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2


REJECTIONS_SQL = f"SELECT feed_row_id, status IS NOT DISTINCT FROM 'Error' FROM label_tracking WHERE {LAST_LABELS}"
BROKER_MARKS_SQL = f"""
    SELECT row_id, broker IS NOT DISTINCT FROM '水' FROM ({FILLED_ROWS_SQL})
    WHERE has_broker_column AND {in_list_sql("merchant", "special_merchant")} AND {LAST_ORDERS}
"""


@pytest.mark.parametrize(
    ("query", "outcomes", "least_area"),
    [
        (predictions.predict_label_rejection, REJECTIONS_SQL, 0.75),
        (predictions.predict_manual_override, BROKER_MARKS_SQL, 0.8),
    ],
    ids=["rejections", "marks"],
)
def test_classifiers_meet_minimum_roc_auc(
    spark, medium_tables, query, outcomes, least_area
):
    rows = query(spark, medium_tables).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        run_sql(medium_tables, outcomes).fetchall()
    )
    assert compute_roc_auc(rows) >= least_area


def test_held_out_manual_overrides_do_not_affect_scores(spark, medium_tables, tmp_path):
    for path in Path(medium_tables).iterdir():
        if path.stem != "order_lines":
            (tmp_path / path.name).symlink_to(path)
    flipped_broker_sql = f"if({LAST_ORDERS} AND sku NOTNULL, if(broker = '水', NULL, '水'), broker) AS broker"
    lines = run_sql(
        medium_tables, f"SELECT * REPLACE ({flipped_broker_sql}) FROM order_lines"
    )
    lines.write_parquet(f"{tmp_path}/order_lines.parquet")
    input_dirs = medium_tables, str(tmp_path)
    original, modified = (
        sorted(predictions.predict_manual_override(spark, tables_dir).collect())
        for tables_dir in input_dirs
    )
    assert [row.marked for row in original] != [row.marked for row in modified]
    assert [row.score for row in original] == pytest.approx(
        [row.score for row in modified], abs=1e-4
    )


def test_forecast_includes_recurring_bulk_orders_and_ignores_outlier(spark):
    past_days = [MONDAY - timedelta(days_ago) for days_ago in range(1, 22)]
    lines = [(day, "CASE", 24) for day in past_days] + [
        (day, "MUG", 500 if day == past_days[0] else 1) for day in past_days
    ]
    forecast_df = forecast_units(
        make_df(spark, "batch_date date, sku string, quantity int", lines), MONDAY
    )
    assert values(forecast_df, "forecast", by="sku") == pytest.approx(
        [24] * 7 + [1] * 7
    )


def test_learns_rare_value_of_high_cardinality_feature(spark, tmp_path):
    rows = [(False, f"common {i}", 2.0) for i in range(5000)] + [(True, "rare", 50.0)]
    predictor = Predictor(col("happened"), {"kind": col("kind")}, weight=col("copies"))
    predictor.train(
        make_df(spark, "happened boolean, kind string, copies double", rows),
        str(tmp_path),
    )
    assert (
        predictor.score(
            make_df(spark, "kind string", [("rare",)]), str(tmp_path), "score"
        )
        .first()
        .score
        > 0.5
    )


def test_forecast_beats_sku_daily_mean_baseline(spark, medium_tables):
    sales = run_sql(medium_tables, UNITS_BY_SKU_SQL).fetchall()
    rows = forecast_sku_units(spark, medium_tables).collect()
    first_day, last_day = min(sales)[0], max(sales)[0]
    held_out_days = [last_day - timedelta(days_ago) for days_ago in range(7)]
    training_sales = [sale for sale in sales if sale[0] not in held_out_days]
    daily_mean = {sku: 0 for _, sku, _ in training_sales}
    for _, sku, units in training_sales:
        daily_mean[sku] += units / ((max(training_sales)[0] - first_day).days + 1)
    actual_units = {(sku, day): units for day, sku, units in sales}
    expected = [
        (sku, day, actual_units.get((sku, day), 0))
        for sku in daily_mean
        for day in held_out_days
    ]
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected)
    total_abs_error = sum(abs(row.units - row.forecast) for row in rows)
    assert total_abs_error <= 0.8 * sum(
        abs(row.units - daily_mean[row.sku]) for row in rows
    )


@pytest.fixture(scope="module")
def other_outcomes(awkward_tables, tmp_path_factory):
    """Copy the edge-case tables, altering the prediction targets in the held-out week."""
    replace_clauses = {
        "label_tracking": f"""REPLACE (
            if({LAST_LABELS}, cost + 50, cost)::DECIMAL(10, 2) AS cost,
            if({LAST_LABELS}, tracking_at + INTERVAL 9 DAY, tracking_at) AS tracking_at,
            if({LAST_LABELS} AND status = 'Refunded', 'Error', status) AS status)""",
        "order_lines": f"REPLACE (if({LAST_ORDERS} AND sku NOTNULL, '4', quantity) AS quantity)",
    }
    output_dir = tmp_path_factory.mktemp("other-outcomes")
    for path in Path(awkward_tables).iterdir():
        modified = run_sql(
            awkward_tables,
            f"SELECT * {replace_clauses.get(path.stem, '')} FROM {path.stem}",
        )
        modified.write_parquet(str(output_dir / path.name))
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        predictions.predict_label_cost,
        predictions.predict_transit_days,
        predictions.predict_label_rejection,
        forecast_sku_units,
    ],
)
def test_predictions_handle_edge_cases_without_target_leakage(
    spark, awkward_tables, other_outcomes, query
):
    original, modified = (
        query(spark, tables_dir).collect()
        for tables_dir in (awkward_tables, other_outcomes)
    )
    assert to_multiset(row[:-1] for row in original) != to_multiset(
        row[:-1] for row in modified
    )
    predicted = {row[:-2]: row[-1] for row in original}
    assert all(0 <= value < math.inf for value in predicted.values())
    assert {row[:-2]: row[-1] for row in modified} == pytest.approx(predicted, abs=1e-4)


@pytest.mark.parametrize("outcomes", [[], [False, False], [True]])
def test_saved_model_scores_after_training_on_empty_or_single_class_data(
    spark, tmp_path, outcomes
):
    predictor = Predictor(col("happened"), {"kind": col("kind")})
    predictor.train(
        make_df(spark, "happened boolean, kind string", zip(outcomes)), str(tmp_path)
    )
    unseen_df = make_df(spark, "row_id int, kind string", [(1, "unseen"), (2, None)])
    scored_df = predictor.score(unseen_df, str(tmp_path), "score")
    assert values(scored_df, "score") == [float(any(outcomes))] * 2
