"""Tests for deduplication, row validation and watermark filtering."""

import math
from datetime import datetime

import pytest

from tests import sample_data
from tests.comparing import values
from tests.sample_data import (
    ONE_MICROSECOND,
    bronze,
    customer,
    day,
    make_df,
    make_order,
    product,
)
from tillhouse.entities import CUSTOMERS, ENTITIES, FINITE_SALES, PRODUCTS, SALES
from tillhouse.operators.validation import (
    REJECT_REASON,
    accepted,
    build_silver_rows,
    validate_rows,
    validate_latest_versions,
    rejected,
)
from tillhouse.operators.watermarks import (
    DEFAULT_WATERMARK,
    filter_by_watermark,
    read_watermark,
)
from tillhouse.sources.inputs import CONTROL_SCHEMA


def test_keys_are_trimmed_before_deduplication(spark):
    bronze_df = bronze(
        spark,
        SALES,
        make_order("7", day(1), "1"),
        make_order(" 7", day(2)),
        make_order("07", day(1)),
    )
    assert values(build_silver_rows(bronze_df, SALES), "order_id", "order_amount") == [
        ("07", 10),
        ("7", 10),
    ]


def test_tie_break_picks_greatest_raw_row_regardless_of_input_order(spark):
    tied_rows = [make_order("7", day(1), amount) for amount in ("10", "9", None, "10")]
    for rows in (tied_rows, tied_rows[::-1]):
        assert values(
            build_silver_rows(bronze(spark, SALES, *rows), SALES), "order_amount"
        ) == [9]


def test_rejected_latest_version_does_not_fall_back_to_older_version(spark):
    bronze_df = bronze(
        spark, SALES, make_order("7", day(1)), make_order("7", day(2), "0")
    )
    assert build_silver_rows(bronze_df, SALES).isEmpty()


def test_reject_reason_is_first_failing_column(spark):
    rows = [
        customer(1, day(1)),
        customer(2, day(1), name="", city=None),
        customer(3, day(1), name=None, email="nobody"),
        customer(4, day(1), email=None),
        customer(None, day(1), name=None),
    ]
    assert values(
        validate_rows(bronze(spark, CUSTOMERS, *rows), CUSTOMERS),
        "customer_id",
        REJECT_REASON,
    ) == [
        ("1", None),
        ("2", None),
        ("3", "full_name"),
        ("4", "email_address"),
        (None, "customer_id"),
    ]


@pytest.mark.parametrize("entity", ENTITIES.values(), ids=ENTITIES)
def test_every_key_is_either_accepted_or_rejected(spark, entity):
    rows = sample_data.awkward()[f"bronze_{entity.name}"]
    records = [dict(zip(entity.raw_schema, row)) for row in rows]
    expected_keys = {
        tuple(
            None if record[key] is None else str(record[key]).strip(" ")
            for key in entity.keys
        )
        for record in records
    }
    validated_df = validate_latest_versions(bronze(spark, entity, *rows), entity)
    accepted_keys, rejected_keys = (
        values(filter_fn(validated_df).select(*entity.keys))
        for filter_fn in (accepted, rejected)
    )
    assert accepted_keys and rejected_keys
    assert len(accepted_keys) + len(rejected_keys) == len(expected_keys)
    assert {*accepted_keys, *rejected_keys} == expected_keys


def test_non_finite_amounts_are_rejected_only_by_finite_sales(spark):
    bronze_df = bronze(
        spark,
        SALES,
        make_order("1", day(1), "NaN"),
        make_order("2", day(1), "Infinity"),
    )
    amounts = dict(
        values(build_silver_rows(bronze_df, SALES), "order_id", "order_amount")
    )
    assert math.isnan(amounts["1"]) and amounts["2"] == math.inf
    assert build_silver_rows(bronze_df, FINITE_SALES).isEmpty()


def test_validation_check_can_be_disabled(spark):
    bronze_df = bronze(spark, PRODUCTS, product("1", day(1), flag="true"))
    assert values(validate_rows(bronze_df, PRODUCTS), REJECT_REASON) == [
        "is_active_flag"
    ]
    assert values(
        validate_rows(bronze_df, PRODUCTS.with_check("is_active_flag", None)),
        REJECT_REASON,
    ) == [None]
    with pytest.raises(ValueError, match="no column colour"):
        PRODUCTS.with_check("colour", None)


def test_watermark_filter_has_microsecond_precision(spark):
    ingestion_times = {
        "a": day(1),
        "b": day(1) + ONE_MICROSECOND,
        "c": day(2),
        "d": day(2) + ONE_MICROSECOND,
        "e": None,
    }
    bronze_df = bronze(
        spark, SALES, *[make_order(*version) for version in ingestion_times.items()]
    )
    assert values(
        filter_by_watermark(bronze_df, after=day(1), until=day(2)), "order_id"
    ) == ["b", "c"]


def test_read_watermark_returns_max_for_exact_name_match(spark):
    watermark_rows = [
        ("sales", "old_job", day(1)),
        ("sales", "load", day(3)),
        ("sales", "load", None),
        ("Sales", "trial", day(9)),
        ("stores", "load_stores", None),
    ]
    control_df = make_df(spark, CONTROL_SCHEMA, watermark_rows)
    assert read_watermark(control_df, source_name="sales") == day(3)
    assert read_watermark(control_df, pipeline_name="old_job") == day(1)
    assert read_watermark(control_df, source_name="stores") == DEFAULT_WATERMARK
    assert read_watermark(control_df, source_name="x' OR '1") == datetime(1900, 1, 1)
