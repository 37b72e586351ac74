"""DuckDB reference queries that give the tests the expected results of end-to-end runs."""

from tillhouse.models.sql import CUSTOMER_IDENTITY_CLUSTERS
from tillhouse.plans.bronze.sql import SALES_LANDING_TO_BRONZE
from tillhouse.plans.silver.sql import (
    INVENTORY_QUARANTINE,
    for_each_source,
    parse_integer_sql,
    with_sources,
)

_RUN_REPORT = """
SELECT '{name}' AS source_name, mark AS old_watermark,
       (SELECT count(*) FROM bronze_{name} WHERE ingestion_time > mark) AS read_rows,
       (SELECT count(*) FROM {name}_runs WHERE run_no = 2) AS total_rows,
       (SELECT count(*) FROM {name}_second_run) AS accepted_rows,
       (SELECT count(reject_reason) FROM {name}_runs WHERE run_no = 2) AS rejected_rows,
       (SELECT count(*) FROM {name}_second_run ANTI JOIN {name}_first_run USING ({keys}))
           AS inserted_rows,
       (SELECT count(*) FROM {name}_second_run SEMI JOIN {name}_first_run USING ({keys}))
           AS updated_rows,
       (SELECT count(*) FROM {name}_merged) AS silver_rows,
       (SELECT count(*) FROM {name}_merged HAVING '{name}' <> 'inventory') AS gold_rows,
       greatest(mark, (SELECT max(ingestion_time) FROM bronze_{name})) AS new_watermark
FROM {name}_mark
"""

RUN_ALL_SOURCES = f"{with_sources()} {for_each_source(_RUN_REPORT)}"

WAREHOUSE_CUSTOMERS_LOAD = f"""{with_sources("customers")}
SELECT try_cast(customer_id AS INTEGER) AS customer_id, full_name, email_address, city, province,
       registration_date::TIMESTAMP AS registration_date, is_loyalty_member
FROM customers_merged
"""

WAREHOUSE_INVENTORY_LOAD = f"""{with_sources("inventory")}
SELECT {parse_integer_sql("inventory_id")} AS inventory_id, {parse_integer_sql("product_id")} AS product_id,
       {parse_integer_sql("store_id")} AS store_id, available_quantity, last_restock_date,
       inventory_status
FROM inventory_merged
"""

WAREHOUSE_INVENTORY_ERRORS = INVENTORY_QUARANTINE

_LATEST_INGESTION_TIME = """
SELECT '{name}' AS source_name, greatest(max(ingestion_time), TIMESTAMP '1900-01-01') AS newest
FROM bronze_{name}
"""

CONTROL_WATERMARK_ADVANCE = f"""
SELECT source_name, old_watermark, greatest(old_watermark, newest) AS last_watermark_value,
       strftime(last_watermark_value, '%Y-%m-%d %H:%M:%S.%f') AS watermark_text
FROM (SELECT source_name, max(last_watermark_value) AS old_watermark FROM control_table GROUP BY 1)
FULL JOIN ({for_each_source(_LATEST_INGESTION_TIME)}) USING (source_name)
"""

_WITH_LANDED_SALES = with_sources("sales", "customers", "stores").replace(
    "FROM bronze_sales",
    f"FROM (FROM bronze_sales UNION ALL BY NAME ({SALES_LANDING_TO_BRONZE}))",
)
_TOTALS = "count(*) AS order_count, sum(order_amount) AS revenue"


def _top_n_sql(source: str, key: str, label: str, n: int) -> str:
    return f"""
    SELECT 'top_{source}', {key},
           row_number() OVER (ORDER BY round(sum(order_amount), 2) DESC, {key})::INT AS rank_no,
           {label}, {_TOTALS}
    FROM priced LEFT JOIN {source}_merged USING ({key})
    GROUP BY {key}, {label} QUALIFY rank_no <= {n}"""


LANDING_TO_DASHBOARDS_RUN = f"""{_WITH_LANDED_SALES},
priced AS (FROM sales_merged WHERE isfinite(order_amount))
SELECT 'sales_by_province' AS report, province AS group_key, NULL::INT AS rank_no,
       NULL::VARCHAR AS label, {_TOTALS}
FROM priced LEFT JOIN customers_merged USING (customer_id) GROUP BY province
UNION ALL {_top_n_sql("customers", "customer_id", "full_name", 100)}
UNION ALL {_top_n_sql("stores", "store_id", "store_name", 10)}
UNION ALL
SELECT 'yearly_sales', year(order_timestamp)::VARCHAR, NULL, NULL, {_TOTALS} FROM priced GROUP BY 2
"""


def _declared_source_sql(
    table: str, keys: str, stamp: str, mark: str, rule: str, shown: str
) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys.split(", "))
    return f"""
    SELECT {shown}, accepted
    FROM (SELECT DISTINCT ON (run_no, {keys}) *
          FROM (SELECT {stamp} AS stamp, *, if({stamp} > TIMESTAMP '{mark}', 2, 1) AS run_no,
                       ({rule} AND {keys_not_null}) IS TRUE AS accepted
                FROM {table} WHERE {stamp} > TIMESTAMP '1900-01-01')
          ORDER BY ALL DESC NULLS LAST)
    QUALIFY NOT accepted OR run_no = max(run_no) FILTER (accepted) OVER (PARTITION BY {keys})"""


_ORDER_LINES = _declared_source_sql(
    table="lineitem",
    keys="l_orderkey, l_linenumber",
    stamp="l_shipdate",
    mark="2000-01-01",
    rule="l_discount <= 0.08",
    shown="""'order_lines' AS source_name, run_no, l_orderkey AS key_1, l_linenumber::INT AS key_2,
        stamp, l_extendedprice AS amount, lower(l_returnflag) AS label""",
)
_WEB_EVENTS = _declared_source_sql(
    table="events",
    keys="event_id",
    stamp="ts",
    mark="2024-01-21",
    rule="upper(event_type) <> 'ERROR'",
    shown="'web_events', run_no, event_id, NULL, stamp, value, upper(event_type)",
)
DECLARED_SOURCES_RUN = f"({_ORDER_LINES}) UNION ALL ({_WEB_EVENTS})"

CUSTOMER_DATA_ERASURE = f"""{with_sources("customers", "sales")},
active AS (
    SELECT customer_id, true AS is_active FROM customers_rows WHERE ingestion_time >= '2024-01-01'
    UNION SELECT customer_id, true FROM sales_silver WHERE order_timestamp >= '2024-01-01'),
lapsed AS (
    SELECT c.customer_id, count(is_active) OVER (PARTITION BY person_id) = 0 AS is_lapsed
    FROM ({CUSTOMER_IDENTITY_CLUSTERS}) c
    LEFT JOIN active a ON a.customer_id = c.customer_id::VARCHAR),
held AS (
    SELECT customer_id::BIGINT AS customer_id, count(*) FILTER (layer = 1) AS in_bronze,
           count(*) FILTER (layer = 2) AS in_silver, count(*) FILTER (layer = 3) AS in_quarantine
    FROM (SELECT customer_id, 1 AS layer FROM customers_rows
          UNION ALL SELECT customer_id, 2 FROM customers_merged
          UNION ALL SELECT customer_id, 3 FROM customers_runs WHERE reject_reason IS NOT NULL)
    GROUP BY 1)
SELECT customer_id, is_lapsed IS TRUE AS erased, if(erased, 0, in_bronze) AS bronze_rows,
       if(erased, 0, in_silver) AS silver_rows, if(erased, 0, in_quarantine) AS quarantine_rows,
       silver_rows AS dimension_rows, silver_rows AS snapshot_rows
FROM held LEFT JOIN lapsed USING (customer_id)
"""
