"""Tests for model accuracy on held-out data and for data leakage from the scored rows."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from datetime import datetime
from decimal import Decimal
from statistics import mean, median

import pytest

from quayside.models.categories import infer_product_category
from quayside.models.freight import estimate_freight
from quayside.models.ratings import predict_low_rating
from quayside.models.unusual_loads import detect_unusual_loads
from tests.support.compare import rows_of
from tests.support.expected import InMemoryDataset
from tests.support.made_up import make_response, write_dataset
from tests.support.rules import md5


def is_before_cutoff(timestamp):
    return timestamp is not None and timestamp < datetime(2025, 4, 1)


def read_quality_report(model_dir):
    [report_path] = model_dir.glob("*/quality.json")
    return json.loads(report_path.read_text())


def test_low_ratings_are_predicted_on_held_out_comments(spark, dataset, tmp_path):
    rows = [
        row
        for row in InMemoryDataset(dataset).stored["feedback"].values()
        if (row["comments"] or "").strip(" \t\r\n")
    ]
    labels = {
        row["feedback_id"]: row["rating"] <= 2 if row["rating"] in range(1, 6) else None
        for row in rows
    }
    scored_ids = [
        r["feedback_id"]
        for r in rows
        if labels[r["feedback_id"]] is None or not is_before_cutoff(r["feedback_date"])
    ]
    predictions = rows_of(predict_low_rating(spark, dataset, str(tmp_path)))
    assert sorted(row[:2] for row in predictions) == sorted(
        (feedback_id, labels[feedback_id]) for feedback_id in scored_ids
    )
    assert all(0 <= probability <= 1 for _, _, probability in predictions)
    if len(predictions) >= 200:
        pos_scores, neg_scores = (
            sorted(p for _, is_low, p in predictions if is_low is label)
            for label in (True, False)
        )
        auc = mean(
            (bisect_left(neg_scores, p) + bisect_right(neg_scores, p))
            / 2
            / len(neg_scores)
            for p in pos_scores
        )
        assert auc >= 0.8
        assert read_quality_report(tmp_path)["area_under_roc"] == pytest.approx(
            auc, abs=0.01
        )


def test_rating_prediction_depends_only_on_comment(spark, tmp_path):
    # These comments are synthetic test data.
    training_samples = [("it broke", 1), ("lovely", 5)] * 10
    rows = [
        {"comments": text, "rating": rating, "feedback_date": datetime(2025, 1, 1)}
        for text, rating in training_samples
    ]
    rows += [
        {"comments": text, "rating": rating}
        for text, rating in [("It BROKE", 5), ("it broke", 1), ("lovely", 1)]
    ]
    data_dir = write_dataset(
        tmp_path,
        stg_feedback=[row | {"feedback_id": str(n)} for n, row in enumerate(rows)],
    )
    mixed_case_prob, lowercase_prob, favorable_prob = (
        probability
        for _, _, probability in sorted(rows_of(predict_low_rating(spark, data_dir)))
    )
    assert mixed_case_prob == lowercase_prob > 0.5 > favorable_prob


def test_freight_estimates_beat_median_baseline(spark, dataset, tmp_path):
    items = InMemoryDataset(dataset).stored["order_items"]
    training = {
        k: r
        for k, r in items.items()
        if (r["freight_value"] or 0) > 0 and is_before_cutoff(r["shipping_limit_date"])
    }
    predictions = rows_of(estimate_freight(spark, dataset, str(tmp_path)))
    assert sorted(row[:2] for row in predictions) == sorted(
        items.keys() - training.keys()
    )
    assert all(
        math.isfinite(estimate) and estimate >= 0 for *_, estimate in predictions
    )
    if len(training) >= 1000:
        median_freight = median(
            float(row["freight_value"]) for row in training.values()
        )
        test_pairs = [
            (freight, estimate)
            for _, _, freight, estimate in predictions
            if (freight or 0) > 0
        ]
        mae = mean(abs(freight - estimate) for freight, estimate in test_pairs)
        assert mae <= 0.5 * mean(
            abs(freight - median_freight) for freight, _ in test_pairs
        )
        assert read_quality_report(tmp_path)["mean_absolute_error"] == pytest.approx(
            mae
        )


def test_categories_are_predicted_for_held_out_products(spark, dataset, tmp_path):
    categories = {
        row["product_id"]: row["product_category_name"]
        for row in InMemoryDataset(dataset).stored["products"].values()
    }
    training = {
        product_id: label
        for product_id, label in categories.items()
        if label is not None and md5(product_id)[0] not in "0123"
    }
    predictions = rows_of(infer_product_category(spark, dataset, str(tmp_path)))
    assert sorted(row[0] for row in predictions) == sorted(
        categories.keys() - training.keys()
    )
    assert {predicted for _, _, predicted in predictions} <= set(training.values())
    if len(training) >= 100:
        accuracy = mean(
            label == predicted
            for _, label, predicted in predictions
            if label is not None
        )
        assert accuracy >= 0.8
        assert read_quality_report(tmp_path)["accuracy"] == pytest.approx(accuracy)


def test_models_return_defaults_without_training_rows(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        stg_products=[{"product_id": "p"}],
        stg_order_items=[
            {"order_id": "o", "order_item_id": 1, "freight_value": Decimal(9)}
        ],
        stg_feedback=[{"feedback_id": "f", "comments": "fine", "rating": 1}],
    )
    assert rows_of(infer_product_category(spark, data_dir)) == [("p", None, None)]
    assert rows_of(estimate_freight(spark, data_dir)) == [("o", 1, 9.0, 0.0)]
    assert rows_of(predict_low_rating(spark, data_dir)) == [("f", True, 0.5)]


def test_flags_only_responses_with_injected_anomalies(spark, tmp_path):
    rng = random.Random(7)

    def make_items(count, **overrides):
        def make_item(index):
            price = round(rng.lognormvariate(3, 0.4), 2)
            return {
                "order_id": "o",
                "order_item_id": 1 + index % 3,
                "seller_id": "s",
                "price": price,
            } | overrides

        return [make_item(index) for index in range(count)]

    anomalies = {
        ("", "record_count"): make_items(2000),
        ("seller_id", "null_rate"): make_items(20, seller_id=None),
        ("price", "typical"): make_items(20, price=2500),
        ("price", "highest"): make_items(30) + make_items(1, price=1e6),
        ("price", "lowest"): make_items(30) + make_items(1, price=-40),
    }
    bodies = [
        *anomalies.values(),
        *(make_items(rng.randint(10, 30)) for _ in range(200)),
    ]
    data_dir = write_dataset(
        tmp_path,
        api_responses=[
            make_response(n, "order_items", body) for n, body in enumerate(bodies)
        ],
    )
    flags = set(
        rows_of(
            detect_unusual_loads(spark, data_dir).select(
                "response_id", "field_name", "measure"
            )
        )
    )
    assert {
        (response_id, *anomaly) for response_id, anomaly in enumerate(anomalies)
    } <= flags
    assert {response_id for response_id, _, _ in flags} == set(range(len(anomalies)))


def test_flags_only_small_fraction_of_valid_responses(spark, dataset):
    valid_ids = {
        r.response_id
        for r in InMemoryDataset(dataset).responses
        if r.records and len(r.valid) == len(r.records)
    }
    flagged_ids = {
        response_id for response_id, *_ in rows_of(detect_unusual_loads(spark, dataset))
    }
    assert flagged_ids <= valid_ids and len(flagged_ids) <= 0.15 * len(valid_ids)


def test_scores_short_history_and_reports_insufficient_history(spark, tmp_path):
    def make_body(price):
        return [{"order_id": "o", "order_item_id": 1, "price": price}]

    responses = [
        make_response(n, "order_items", make_body(price))
        for n, price in enumerate([20, 22, 19, 21, 23, 20, 210_000])
    ]
    data_dir = write_dataset(
        tmp_path,
        api_responses=[*responses, make_response(9, "sellers", [{"seller_id": "s"}])],
    )
    findings = rows_of(
        detect_unusual_loads(spark, data_dir)
        .select("response_id", "finding")
        .distinct()
    )
    assert sorted(findings) == [(6, "unusual"), (9, "not_judged")]
