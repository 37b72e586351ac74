"""Tests for models on data with known expected results. All customer data is synthetic."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from tests.comparing import values
from tests.sample_data import bronze, customer, day, make_df
from tillhouse.concurrency import run_concurrently
from tillhouse.entities import SALES
from tillhouse.lake import Lake
from tillhouse.models.forecast import fit_store_models, forecast_revenue
from tillhouse.models.recommendations import RecommendationHits, recommend
from tillhouse.models.repeat_purchase import (
    RepeatModel,
    RepeatQuality,
    predict_repeat_purchases,
)
from tillhouse.models.segments import Segmentation
from tillhouse.reports.measures import Period

CUTOFF = date(2025, 7, 1)


def make_sale(
    days_from_cutoff, buyer="1", product_id="1", store="1", amount=10.0
) -> tuple:
    order_time = datetime(2025, 7, 1, 12) + timedelta(days=days_from_cutoff)
    return (
        "1",
        str(buyer),
        str(product_id),
        store,
        amount,
        "store",
        order_time,
        order_time,
    )


def test_forecast_matches_least_squares_fit(spark):
    rng = random.Random(9)
    revenue = [
        rng.choice([0, 200 - 4 * day_index + rng.random() * 30])
        for day_index in range(45)
    ]
    rows = [
        make_sale(n - 45, amount=amount) for n, amount in enumerate(revenue) if amount
    ]
    rows += [
        make_sale(-3, amount=float("nan")),
        make_sale(0),
        make_sale(-46),
        make_sale(-3, store="unknown"),
    ]
    stores_df = make_df(spark, {"store_id": "string"}, [("1",), ("idle",)])
    training_period = Period(CUTOFF - timedelta(days=45), CUTOFF)
    store_models = fit_store_models(
        make_df(spark, SALES.schema, rows), stores_df, training_period
    )
    forecast_period = Period(CUTOFF, CUTOFF + timedelta(days=28))
    predicted = [
        row[-1] for row in values(forecast_revenue(store_models, forecast_period))
    ]

    design_matrix = np.column_stack([np.eye(7)[np.arange(73) % 7], np.arange(73)])
    expected = design_matrix[45:] @ np.linalg.lstsq(design_matrix[:45], revenue)[0]
    assert expected.min() < 0 < expected.max()
    assert predicted == pytest.approx([*expected.clip(0), *[0] * 28])


def test_reloaded_segmentation_assigns_segments_and_ignores_constant_features(
    spark, lake
):
    schema = {"recency_days": "int", "order_count": "bigint", "revenue": "double"}
    rows = [(7, 1, 100.0**exponent + n) for exponent in range(1, 6) for n in range(9)]
    features_df = make_df(spark, schema, rows)
    Segmentation.fit(features_df).save(lake)
    loaded_model = Segmentation.load(lake)
    assert loaded_model.scales[:2] == [0, 0]
    assert [row[-1] for row in values(loaded_model.assign(features_df))] == sorted(
        [*range(5)] * 9
    )


def test_post_cutoff_orders_set_labels_without_leaking_into_predictions(spark, lake):
    rng = random.Random(10)
    lapsed_orders = [
        make_sale(-rng.randrange(300, 600), buyer)
        for buyer in range(30)
        for _ in range(3)
    ]
    loyal_orders = [
        make_sale(-rng.randrange(1, 600), buyer)
        for buyer in range(30, 60)
        for _ in range(15)
    ]
    future_orders = [make_sale(179, buyer) for buyer in range(30, 70)] + [
        make_sale(180, buyer=0)
    ]

    def predict(lake, rows):
        return values(
            predict_repeat_purchases(lake, make_df(spark, SALES.schema, rows), CUTOFF)
        )

    without_future, with_future = run_concurrently(
        spark,
        lambda: predict(Lake.scratch(spark), lapsed_orders + loyal_orders),
        lambda: predict(lake, lapsed_orders + loyal_orders + future_orders),
    )
    assert [row[-1] for row in with_future] == pytest.approx(
        [row[-1] for row in without_future]
    )
    metrics = RepeatQuality.load(lake)
    assert metrics.customers == 60 and metrics.area_under_roc > 0.95
    assert metrics.squared_error < metrics.constant_squared_error == pytest.approx(0.25)
    assert RepeatModel.load(lake).weights


def test_recommends_products_bought_by_similar_customers(spark, lake):
    segment_products = {
        "cook": ["pan", "pot", "knife", "whisk"],
        "gardener": ["hoe", "rake", "seed", "hose"],
    }
    customers = [("cook", n) for n in range(40)] + [("gardener", n) for n in range(24)]
    held_out = {
        f"{segment}{n}": segment_products[segment][n % 4] for segment, n in customers
    }
    rows = [
        make_sale(
            0 if product == held_out[f"{segment}{n}"] else -1, f"{segment}{n}", product
        )
        for segment, n in customers
        for product in segment_products[segment]
    ]
    rows += [make_sale(5, buyer, "novelty") for buyer in held_out]
    recommendations_df = recommend(
        lake, make_df(spark, SALES.schema, rows), CUTOFF, n=1
    )
    assert dict(values(recommendations_df, "customer_id", "product_id")) == held_out
    assert RecommendationHits.load(lake) == RecommendationHits(
        model_hits=64, baseline_hits=40
    )


def make_customer(customer_id, name, city, email=None) -> tuple:
    return customer(
        customer_id, day(1), name, email or f"{customer_id}@example.com", city
    )
