"""Test that sketches stay within their error bounds and models beat their baselines on held-out rentals."""

from datetime import datetime

import pandas as pd
import pytest

from tests.support.awkward import generate_edge_case_rows
from tests.support.compare import run_sql
from tests.support.sources import write_sources
from tillhouse.model.classes import approx_class_thresholds
from tillhouse.plain_sql import prepend_definitions
from tillhouse.plans.aggregate_loads import approx_distinct_customers_rollup
from tillhouse.prediction.churn import customer_churn_model
from tillhouse.prediction.late_returns import late_return_model


@pytest.fixture
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


def query_ground_truth(source_dir: str, query: str) -> list[tuple]:
    return run_sql(source_dir, prepend_definitions(query))[1]


def area_under_curve(labels: list[int], scores: list[float]) -> float:
    positive_ranks = pd.Series(scores).rank()[pd.Series(labels) == 1]
    n_pos = sum(labels)
    return (positive_ranks.sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def assert_beats_baseline(
    predictions: list[tuple],
    expected: list[tuple],
    auc_margin: float,
    calibration_tol: float,
) -> None:
    """Check AUC against the baseline and check calibration. Rows are (id, label, score); `expected` has baseline scores."""
    ids, labels, probabilities = map(list, zip(*sorted(predictions), strict=True))
    expected_ids, expected_labels, baseline_scores = map(
        list, zip(*sorted(expected), strict=True)
    )
    assert (ids, labels) == (expected_ids, expected_labels)
    assert all(0 <= probability <= 1 for probability in probabilities)
    assert (
        area_under_curve(labels, probabilities)
        >= area_under_curve(labels, baseline_scores) + auc_margin
    )
    assert abs(sum(probabilities) - sum(labels)) / len(labels) <= calibration_tol


def test_approximate_thresholds_are_within_rank_error_bounds(spark, data_root):
    source_dir = str(data_root / "sf0.1")
    spends = [
        spend for (spend,) in query_ground_truth(source_dir, "SELECT spend FROM payer")
    ]
    gold, silver = approx_class_thresholds(spark, source_dir).collect()
    assert (gold.customer_class, silver.customer_class) == (
        "Gold",
        "Silver",
    ) and gold.threshold >= silver.threshold
    for row in (gold, silver):
        assert row.payer_count == len(spends) and row.threshold in spends
        assert (
            sum(spend < row.threshold for spend in spends)
            <= (row.quantile + 0.001) * len(spends) + 1
        )
        assert (
            sum(spend <= row.threshold for spend in spends)
            >= (row.quantile - 0.001) * len(spends) - 1
        )


def test_sketch_rollup_approximates_distinct_customer_counts(spark, folder):
    query = """SELECT ['year_category', 'year', 'category', 'all'][grouping(year, category_name) + 1], year,
                   category_name, count(*), count(DISTINCT customer_id) FROM sale GROUP BY CUBE (year, category_name)"""
    exact = {row[:3]: row[3:] for row in query_ground_truth(folder, query)}
    estimated = {
        row[:3]: row[3:]
        for row in approx_distinct_customers_rollup(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for group, (rental_count, customer_count) in exact.items():
        assert estimated[group] == (
            rental_count,
            pytest.approx(customer_count, rel=0.05, abs=2),
        )


def test_late_return_model_beats_rental_duration_baseline(spark, folder):
    query = """SELECT rental_id, (return_date::DATE - rental_date::DATE > rental_duration)::INT, -rental_duration
                   FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
                   WHERE year(rental_date) >= 2006 AND year(return_date) >= 2006"""
    assert_beats_baseline(
        late_return_model(spark, folder).collect(),
        query_ground_truth(folder, query),
        0.03,
        0.06,
    )


def test_late_return_model_has_no_leakage_from_future_returns(
    spark, awkward_dir, tmp_path
):
    rows = generate_edge_case_rows()
    cutoff = datetime(2006, 7, 1)
    for rental in rows["raw_rental"]:
        if rental["return_date"] and rental["return_date"] >= cutoff:
            rental["return_date"] = datetime(2008, 1, 1)
    query = "SELECT rental_id FROM rental WHERE rental_date::DATE <= DATE '2006-07-01'"
    rented_by_cutoff = {
        rental_id for (rental_id,) in query_ground_truth(awkward_dir, query)
    }
    before, after = (
        {
            row.rental_id: row.late_probability
            for row in late_return_model(spark, source_dir).collect()
        }
        for source_dir in (awkward_dir, write_sources(tmp_path, **rows))
    )
    scored_ids = rented_by_cutoff & before.keys()
    assert len(scored_ids) > 10 and all(
        after[rental_id] == pytest.approx(before[rental_id], abs=1e-6)
        for rental_id in scored_ids
    )


def test_churn_model_beats_recency_baseline(spark, folder):
    query = """SELECT customer_id, bool_and(ago > 0)::INT, min(ago) FILTER (ago > 0)
                   FROM (SELECT customer_id, (max(rental_date) OVER ())::DATE - 30 - rental_date::DATE AS ago
                         FROM rental)
                   GROUP BY customer_id HAVING max(ago) > 0"""
    assert_beats_baseline(
        customer_churn_model(spark, folder).collect(),
        query_ground_truth(folder, query),
        0,
        0.1,
    )


def test_models_return_default_score_without_training_data(spark, tmp_path):
    rentals = [
        {"rental_date": datetime(2006, 2, 1), "return_date": datetime(2006, 2, 9)},
        {"rental_id": 2, "customer_id": 2, "rental_date": datetime(2006, 3, 10)},
    ]
    source_dir = write_sources(tmp_path, raw_rental=rentals)
    assert late_return_model(spark, source_dir).collect() == [(1, 1, 0.5)]
    assert customer_churn_model(spark, source_dir).collect() == [(1, 1, 0.5)]
