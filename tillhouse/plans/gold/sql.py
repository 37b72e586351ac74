"""DuckDB SQL reference implementations of the gold queries, used by the tests."""

from tillhouse.plans.silver.sql import with_sources

DIM_CUSTOMER_BUILD = f"""{with_sources("customers")}
SELECT * EXCLUDE (ingestion_time) FROM customers_merged
"""

DIM_PRODUCT_BUILD = f"""{with_sources("products")}
SELECT product_id, product_name, product_category, unit_price, brand, is_active_flag
FROM products_merged
"""

DIM_STORE_BUILD = f"""{with_sources("stores")}
SELECT * EXCLUDE (ingestion_time) FROM stores_merged
"""

DIM_CUSTOMER_COLUMN_UPSERT = f"""{with_sources("customers")}
SELECT merged.* EXCLUDE (ingestion_time), target.ingestion_time
FROM customers_merged merged LEFT JOIN customers_first_run target USING (customer_id)
"""


def _validity_periods_sql(name: str, key: str, attributes: str) -> str:
    return f"""{with_sources(name)},
    openings AS (
        FROM {name}_history
        QUALIFY row({attributes}) IS DISTINCT FROM
                lag(row({attributes})) OVER (PARTITION BY {key} ORDER BY ingestion_time))
    SELECT {key}, {attributes}, row_number() OVER in_time::INT AS version_no,
           ingestion_time AS valid_from, lead(ingestion_time) OVER in_time AS valid_to,
           valid_to IS NULL AS is_current
    FROM openings WINDOW in_time AS (PARTITION BY {key} ORDER BY ingestion_time)
    """


DIM_CUSTOMER_HISTORY = _validity_periods_sql(
    "customers",
    "customer_id",
    "full_name, email_address, city, province, registration_date, is_loyalty_member",
)

DIM_PRODUCT_HISTORY = _validity_periods_sql(
    "products",
    "product_id",
    "product_name, product_category, brand, unit_price, is_active_flag",
)

FACT_SALES_BUILD = f"""{with_sources("sales")}
SELECT order_id, customer_id, product_id, store_id, order_timestamp, order_amount FROM sales_silver
"""


def _orphan_keys_sql(dimension: str) -> str:
    return f"""
    SELECT '{dimension}' AS dimension, {dimension}_id AS missing_id,
           if({dimension}_id IN (SELECT {dimension}_id FROM {dimension}s_read),
              'rejected', 'unknown') AS cause,
           count(*) AS order_count,
           coalesce(sum(order_amount) FILTER (isfinite(order_amount)), 0) AS revenue,
           min(order_timestamp) AS first_order_at
    FROM sales_silver ANTI JOIN {dimension}s_silver USING ({dimension}_id)
    GROUP BY {dimension}_id
    """


FACT_ORPHAN_KEYS = f"""{with_sources("sales", "customers", "products", "stores")}
{_orphan_keys_sql("customer")} UNION ALL {_orphan_keys_sql("product")} UNION ALL {_orphan_keys_sql("store")}
"""

FACT_SALES_POINT_IN_TIME = f"""{with_sources("sales", "customers", "products")}
SELECT s.order_id, s.customer_id, s.product_id, s.order_timestamp, s.order_amount,
       c.province, c.ingestion_time AS customer_version_at,
       p.unit_price, p.ingestion_time AS product_version_at
FROM sales_silver s
ASOF LEFT JOIN customers_history c
    ON c.customer_id = s.customer_id AND s.order_timestamp >= c.ingestion_time
ASOF LEFT JOIN products_history p
    ON p.product_id = s.product_id AND s.order_timestamp >= p.ingestion_time
"""

DAILY_SALES_INCREMENTAL_REFRESH = f"""{with_sources("sales")},
touched AS (
    SELECT order_timestamp::DATE AS order_date, store_id FROM sales_second_run
    UNION
    SELECT order_timestamp::DATE, store_id
    FROM sales_first_run SEMI JOIN sales_second_run USING (order_id)),
rebuilt AS (
    SELECT order_timestamp::DATE AS order_date, store_id,
           count(*) AS order_count, sum(order_amount) AS revenue
    FROM sales_merged WHERE isfinite(order_amount) GROUP BY ALL)
SELECT rebuilt.*, touched.store_id IS NOT NULL AS refreshed
FROM rebuilt LEFT JOIN touched USING (order_date, store_id)
"""
