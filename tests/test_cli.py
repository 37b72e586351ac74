"""End-to-end CLI tests, from landing files to published reports."""

import pytest

from tests.comparing import values
from tests.sample_data import (
    SALES_HEADER,
    customer,
    day,
    make_order,
    product,
    write_file,
)
from tillhouse import catalog
from tillhouse.cli import main
from tillhouse.config import Deployment
from tillhouse.declarations import ConfigError
from tillhouse.entities import CUSTOMERS, PRODUCTS, SALES
from tillhouse.plans.bronze.unstamped import missing_timestamp_table
from tillhouse.reports.publishing import REPORTS
from tillhouse.sources.inputs import CONTROL_SCHEMA
from tillhouse.streaming.sales import EnrichedSalesFeed


@pytest.fixture
def config(lake, tmp_path, empty_data) -> str:
    rows = [
        customer(1, day(1)),
        customer(2, day(2)),
        customer(3, day(3)),
        customer(4, None),
    ]
    write_file(tmp_path / "customers" / "rows.parquet", CUSTOMERS.raw_schema, rows)
    write_file(
        tmp_path / "control.parquet", CONTROL_SCHEMA, [("customers", "earlier", day(1))]
    )
    (tmp_path / "landing").mkdir()
    lines = [
        SALES_HEADER,
        "1,2,1,1,30,store,2025-01-05",
        "2,9,1,1,10,online,2025-01-06",
    ]
    (tmp_path / "landing" / "monday.csv").write_text("\n".join(lines))
    (tmp_path / "site.toml").write_text(f"""
        lake.root = "{lake.root}"
        sources.customers.path = "{tmp_path}/customers"
        sources.products.path = "{empty_data}/bronze_products.parquet"
        sources.stores.path = "{empty_data}/bronze_stores.parquet"
        sources.inventory.path = "{empty_data}/bronze_inventory.parquet"
        landing.sales.path = "{tmp_path}/landing"
        control.path = "{tmp_path}/control.parquet"
    """)
    return str(tmp_path / "site.toml")


def test_pipeline_runs_end_to_end(lake, config, capsys):
    main(["ingest", config, "sales"])
    main(["run", config])
    main(["publish", config, "2025-01-01", "2026-01-01"])
    main(["stream", config, "sales_feed"])
    assert all(
        lake.folder("reporting", name).exists() for name in [*REPORTS, "fact_sales"]
    )
    by_province_df = lake.snapshot("reporting", "sales_by_province").read()
    assert values(by_province_df, "province", "revenue_share") == [
        ("ON", 0.75),
        (None, 0.25),
    ]
    feed_df = lake.log("gold", EnrichedSalesFeed.name, EnrichedSalesFeed.columns).read()
    assert values(feed_df, "order_id", "customer_province") == [
        ("1", "ON"),
        ("2", None),
    ]
    capsys.readouterr()
    main(["health", config])
    assert capsys.readouterr().out.count("Success") == 7


def test_single_source_preview_load_and_backfill(lake, config, capsys):
    main(["preview", config, "customers"])
    assert capsys.readouterr().out.count("Ann Lee") == 2
    main(["backlog", config])
    assert "earlier" in capsys.readouterr().out
    assert not lake.folder("control", "watermarks").exists()
    main(["load", config, "customers", "--until", "2025-01-01T19:00-05:00"])
    assert values(lake.silver(CUSTOMERS).read(), "customer_id") == ["2"]
    main(["preview", config, "customers"])
    assert capsys.readouterr().out.count("Ann Lee") == 1
    main(["backfill", config, "customers"])
    assert values(lake.silver(CUSTOMERS).read(), "customer_id") == ["1", "2", "3"]
    main(["unstamped", config, "customers"])
    assert values(missing_timestamp_table(lake, CUSTOMERS).read(), "customer_id") == [4]


def test_typed_flags_load_and_declared_column_propagates_to_fact_table(lake, tmp_path):
    for product_id, (data_type, flag) in enumerate(
        [("bigint", 1), ("double", 0.0), ("boolean", True)]
    ):
        schema = PRODUCTS.raw_schema | {"is_active_flag": data_type}
        row = product(str(product_id), day(1), flag=flag)
        write_file(tmp_path / "products" / f"{data_type}.parquet", schema, [row])
    write_file(
        tmp_path / "sales" / "old.parquet", SALES.raw_schema, [make_order("a", day(1))]
    )
    rows = [
        (*make_order("b", day(2)), " Retail"),
        (*make_order("c", day(2), "0"), "web"),
    ]
    evolved_schema = SALES.raw_schema | {"channel_type": "string"}
    write_file(tmp_path / "sales" / "new.parquet", evolved_schema, rows)
    (tmp_path / "site.toml").write_text(f"""
        lake.root = "{lake.root}"
        sources.products.path = "{tmp_path}/products"
        sources.sales.path = "{tmp_path}/sales"
        sources.sales.columns.channel_type = "string"
    """)
    main(["run", str(tmp_path / "site.toml")])
    flags = values(lake.silver(PRODUCTS).read(), "product_id", "is_active_flag")
    assert flags == [("0", True), ("1", False), ("2", True)]
    fact_df = lake.snapshot("reporting", "fact_sales").read()
    assert values(fact_df, "order_id", "channel_type") == [
        ("a", None),
        ("b", " Retail"),
    ]
    rejected_df = lake.spark.read.parquet(lake.quarantine(SALES).folder.path)
    assert values(rejected_df, "channel_type") == ["web"]


def test_lists_queries_and_writes_query_output(spark, awkward_data, tmp_path, capsys):
    main(["queries"])
    assert set(catalog.get_all_queries()) <= set(capsys.readouterr().out.split())
    main(["query", "top_stores", awkward_data, "--out", str(tmp_path / "out")])
    assert values(spark.read.parquet(str(tmp_path / "out")), "rank_no")[:3] == [1, 2, 3]


def test_secrets_are_read_from_environment_variables(spark, tmp_path, monkeypatch):
    path = tmp_path / "site.toml"
    path.write_text("""
        lake.root = "/lake"
        control = { format = "jdbc", options = { password = "${CONTROL_PASSWORD}" } }
    """)
    monkeypatch.delenv("CONTROL_PASSWORD", raising=False)
    with pytest.raises(ConfigError, match="CONTROL_PASSWORD"):
        Deployment.from_file(spark, path)
    # Dummy password, used only in this test.
    monkeypatch.setenv("CONTROL_PASSWORD", "made-up")
    deployment = Deployment.from_file(spark, path)
    assert deployment.lake.control_store.watermarks.options == {"password": "made-up"}
    assert (
        deployment.lake.control_store.watermarks.reader_options()["preferTimestampNTZ"]
        == "true"
    )
    assert "made-up" not in repr(deployment)


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("", "needs a root"),
        ("lake.root = '/lake'\nsources.Sales.path = '/raw'", "'Sales' is not built in"),
        ("lake.root = '/lake'", "no [sources.sales]"),
    ],
)
def test_invalid_config_exits_with_error_message(
    spark, tmp_path, capsys, text, complaint
):
    (tmp_path / "site.toml").write_text(text)
    with pytest.raises(SystemExit):
        main(["load", str(tmp_path / "site.toml"), "sales"])
    assert complaint in capsys.readouterr().err
