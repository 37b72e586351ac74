"""Tests for incremental loads into the silver and quarantine tables."""

from datetime import timedelta

import pytest

from tests.comparing import values
from tests.sample_data import bronze, day, make_order, product
from tillhouse.entities import PRODUCTS, SALES, make_lenient_sales_entity
from tillhouse.operators.watermarks import DEFAULT_WATERMARK
from tillhouse.plans.silver import backfill
from tillhouse.plans.silver.load import LoadResult, SilverLoad
from tillhouse.plans.silver.release import reprocess_quarantined

ORDER_HISTORY = [
    make_order("kept", day(1), "1"),
    make_order("kept", day(1), "1"),
    make_order("corrected", day(1), "2"),
    make_order("cancelled", day(1), "3"),
    make_order("repaired", day(1.5), "junk"),
    make_order("corrected", day(2), "20"),
    make_order("repaired", day(2), "40"),
    make_order("cancelled", day(2.2), "30"),
    make_order("cancelled", day(2.5), "0"),
    make_order("unstamped", None),
]
EXPECTED_AMOUNTS = [("cancelled", 3), ("corrected", 20), ("kept", 1), ("repaired", 40)]


@pytest.fixture
def load(lake):
    return SilverLoad.into(lake, SALES)


@pytest.fixture
def history(spark):
    return bronze(spark, SALES, *ORDER_HISTORY)


def amounts(load):
    return values(load.silver.read(), "order_id", "order_amount")


def test_incremental_load_advances_watermark_and_is_idempotent(load, history):
    first_result = load.run(history, until=day(1.9))
    assert first_result == LoadResult("sales", DEFAULT_WATERMARK, 5, 4, 3, 1, day(1.5))
    for _ in range(2):
        second_result = load.run(history, first_result.new_watermark)
        assert second_result == LoadResult("sales", day(1.5), 4, 3, 2, 1, day(2.5))
        assert amounts(load) == EXPECTED_AMOUNTS
        assert values(load.rejects(), "run_no", "order_id", "reject_reason") == [
            (1, "repaired", "order_amount"),
            (2, "cancelled", "order_amount"),
        ]


def test_empty_batch_keeps_watermark_and_creates_table(load, history):
    assert load.run(history, day(9)) == LoadResult("sales", day(9), 0, 0, 0, 0, day(9))
    assert load.silver.exists() and amounts(load) == []


def test_lookback_loads_late_rows_without_duplicating_quarantined_rows(spark, load):
    on_time_rows = [
        make_order("a", day(5)),
        make_order(None, day(5)),
        make_order("bad", day(5), "NaN", placed="?"),
    ]
    late_rows = [
        make_order("late", day(4)),
        make_order("a", day(4), "1"),
        make_order("late_bad", day(4), "0"),
    ]
    load.run(bronze(spark, SALES, *on_time_rows))
    result = load.run(
        bronze(spark, SALES, *on_time_rows, *late_rows),
        day(6),
        lookback=timedelta(days=3),
    )
    assert result.new_watermark == day(6)
    assert amounts(load) == [("a", 10), ("late", 10)]
    assert values(load.rejects(), "run_no", "order_id") == [
        (1, "bad"),
        (1, None),
        (2, "late_bad"),
    ]


def test_raises_on_negative_lookback_or_until_before_watermark(load, history):
    with pytest.raises(ValueError, match="negative lookback"):
        load.run(history, day(2), lookback=timedelta(days=-1))
    with pytest.raises(ValueError, match="before the watermark"):
        load.run(history, day(2), until=day(1))


def test_merge_rejected_writes_invalid_rows_to_silver_and_quarantine(spark, lake):
    load = SilverLoad.into(lake, PRODUCTS, merge_rejected=True)
    rows = [product("1", day(1)), product(None, day(1))]
    rows += [product("1", day(2), price="free"), product(None, day(2))]
    load.run(bronze(spark, PRODUCTS, *rows), until=day(1))
    load.run(bronze(spark, PRODUCTS, *rows), day(1))
    prices = values(load.silver.read(), "product_id", "unit_price")
    assert prices == [("1", None), (None, 20), (None, 20)]
    reasons = values(load.rejects(), "run_no", "reject_reason")
    assert reasons == [(1, "product_id"), (2, "product_id"), (2, "unit_price")]


def test_backfill_matches_daily_runs_and_overwrites_table(spark, lake, load, history):
    load.run(bronze(spark, SALES, make_order("gone from bronze", day(1))))
    assert backfill.backfill_by_day(lake, SALES, history) == day(2.5)
    assert amounts(load) == EXPECTED_AMOUNTS
    load_days = values(
        backfill.backfilled_table(lake, SALES).read(), "order_id", "load_days"
    )
    assert dict(load_days) == {"cancelled": 1, "corrected": 2, "kept": 1, "repaired": 1}
    assert values(load.rejects(), "order_id") == ["cancelled", "repaired"]


def test_reprocessing_recovers_quarantined_orders_without_overwriting_newer_versions(
    spark, lake, load
):
    rows = [make_order("new", day(1), " $1,200")]
    rows += [make_order("old", day(1), "CAD 5"), make_order("old", day(2), "6")]
    rows += [
        make_order("held", day(1)),
        make_order("held", day(2), "7", placed="31/01/2025 23:59"),
    ]
    rows += [make_order("twice", day(1), "$1"), make_order("twice", day(2), "$2")]
    rows += [
        make_order("bad", day(1), "$$1"),
        make_order("bad", day(2), "$1", placed="31/02/2025 10:00"),
    ]
    load.run(bronze(spark, SALES, *rows), until=day(1))
    load.run(bronze(spark, SALES, *rows), day(1))
    lenient_entity = make_lenient_sales_entity(["$", "CAD "], ["dd/MM/yyyy HH:mm"])
    assert values(
        reprocess_quarantined(lake, lenient_entity),
        "order_id",
        "outcome",
        "reject_reason",
    ) == [
        ("bad", "rejected", "order_amount"),
        ("bad", "rejected", "order_timestamp"),
        ("held", "updated", None),
        ("new", "inserted", None),
        ("old", "superseded", None),
        ("twice", "inserted", None),
        ("twice", "superseded", None),
    ]
    reprocess_quarantined(lake, lenient_entity)
    assert amounts(load) == [("held", 7), ("new", 1200), ("old", 6), ("twice", 2)]
    assert load.rejects().count() == 7
