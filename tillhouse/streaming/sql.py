"""DuckDB reference queries that tests compare with the final output of the streaming jobs."""

from tillhouse.plans.silver.sql import version_order_sql, silver_columns, with_sources

STREAM_SALES_SILVER = f"""{with_sources("sales")}
SELECT {silver_columns("sales")} FROM sales_read WHERE reject_reason IS NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {version_order_sql("sales")}) = 1
"""

STREAM_DAILY_REVENUE = f"""
SELECT order_timestamp::DATE AS order_date, sales_channel,
       count(*) AS order_count, sum(order_amount) AS revenue
FROM ({STREAM_SALES_SILVER}) WHERE isfinite(order_amount) GROUP BY ALL
"""

STREAM_SALES_ENRICHMENT = f"""{with_sources("sales", "customers", "products", "stores")}
SELECT order_id, order_timestamp, order_amount, s.ingestion_time,
       c.province AS customer_province, product_category, store_type
FROM (SELECT DISTINCT * FROM sales_read WHERE reject_reason IS NULL) s
LEFT JOIN customers_silver c USING (customer_id)
LEFT JOIN products_silver USING (product_id) LEFT JOIN stores_silver USING (store_id)
"""

STREAM_STOCK_LEVELS = f"""{with_sources("inventory")},
counts AS (
    FROM inventory_read WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, store_id, ingestion_time ORDER BY {version_order_sql("inventory")}) = 1)
SELECT product_id, store_id, available_quantity, ingestion_time AS counted_at,
       lead(available_quantity) OVER backwards AS previous_quantity,
       (available_quantity = 0 AND previous_quantity > 0) IS TRUE AS ran_out
FROM counts WINDOW backwards AS (PARTITION BY product_id, store_id ORDER BY ingestion_time DESC)
QUALIFY row_number() OVER backwards = 1
"""

STREAM_INGESTION_QUALITY = f"""{with_sources("sales", "inventory")},
verdicts AS (
    SELECT 'sales' AS source_name, ingestion_time, reject_reason FROM sales_read
    UNION ALL SELECT 'inventory', ingestion_time, reject_reason FROM inventory_read)
SELECT source_name, window_start, count(*) AS row_count, count(reject_reason) AS invalid_rows,
       invalid_rows / row_count AS invalid_share
FROM (SELECT *, time_bucket(INTERVAL 6 HOUR, ingestion_time) - to_hours(unnest([0, 6, 12, 18]))
                    AS window_start
      FROM verdicts)
GROUP BY source_name, window_start
"""

STREAM_OVERDUE_RUNS = """
WITH starts AS (
    SELECT DISTINCT ON (run_id) run_id, source_name, logged_at AS started_at
    FROM audit_log WHERE run_id <> '' AND status = 'Started'
    ORDER BY logged_at, source_name DESC NULLS LAST),
runs AS (
    SELECT *, (SELECT min(logged_at) FROM audit_log e
               WHERE e.run_id = s.run_id AND status IN ('Success', 'Failed')
                 AND logged_at >= started_at) AS ended_at
    FROM starts s)
SELECT * FROM runs
WHERE coalesce(ended_at, (SELECT max(logged_at) FROM audit_log)) > started_at + INTERVAL 12 HOUR
"""
