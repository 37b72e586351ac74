"""DuckDB SQL equivalents of the exact reports, used as reference queries in tests."""

from tillhouse.plans.silver.sql import with_sources


def with_orders(*other_sources: str) -> str:
    """Build the CTEs for sales and other sources, plus ``priced`` (orders with a finite amount)."""
    return f"""{with_sources("sales", *other_sources)},
    priced AS (
        SELECT *, year(order_timestamp)::INT AS order_year
        FROM sales_silver WHERE isfinite(order_amount))"""


_MONTHS_CTE = """months AS (
    SELECT range::DATE AS month_start
    FROM range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))"""


def _sales_by_province_sql(source: str, key: str) -> str:
    return f"""{with_orders(source)}
    SELECT province, count(*) AS order_count, count(DISTINCT customer_id) AS buyers,
           sum(order_amount) AS revenue,
           revenue / (SELECT sum(order_amount) FROM priced) AS revenue_share
    FROM priced LEFT JOIN {source}_silver USING ({key}) GROUP BY province
    """


SALES_BY_PROVINCE = _sales_by_province_sql("customers", "customer_id")
SALES_BY_STORE_PROVINCE = _sales_by_province_sql("stores", "store_id")


def _top_n_by_revenue_sql(source: str, key: str, dimension_cols: str, n: int) -> str:
    return f"""{with_orders(source)}
    SELECT row_number() OVER (ORDER BY round(sum(order_amount), 2) DESC, {key})::INT AS rank_no,
           {key}, {dimension_cols}, count(*) AS order_count, sum(order_amount) AS revenue
    FROM priced LEFT JOIN {source}_silver USING ({key})
    GROUP BY {key}, {dimension_cols} QUALIFY rank_no <= {n}
    """


TOP_CUSTOMERS = _top_n_by_revenue_sql(
    "customers", "customer_id", "full_name, province, is_loyalty_member", 100
)
TOP_STORES = _top_n_by_revenue_sql(
    "stores", "store_id", "store_name, store_type, province", 10
)

YEARLY_SALES = f"""{with_orders()},
years AS (
    SELECT order_year, count(*) AS order_count, sum(order_amount) AS revenue,
           avg(order_amount) AS average_order
    FROM priced GROUP BY order_year)
SELECT y.*, y.revenue / before.revenue AS ratio_to_prior_year
FROM years y LEFT JOIN years before ON before.order_year = y.order_year - 1
"""

TOP_PRODUCTS_BY_CATEGORY = f"""{with_orders("products")},
sold AS (
    SELECT order_year, product_category, product_id, product_name,
           count(*) AS order_count, sum(order_amount) AS revenue
    FROM priced LEFT JOIN products_silver USING (product_id) GROUP BY ALL)
SELECT order_year, product_category,
       row_number() OVER (category ORDER BY round(revenue, 2) DESC, product_id)::INT AS rank_no,
       product_id, product_name, order_count, revenue,
       revenue / sum(revenue) OVER category AS category_share
FROM sold WINDOW category AS (PARTITION BY order_year, product_category) QUALIFY rank_no <= 5
"""

STORE_MONTHLY_TREND = f"""{with_orders("stores")}, {_MONTHS_CTE},
monthly AS (
    SELECT s.store_id, month_start, count(order_id) AS order_count,
           coalesce(sum(order_amount), 0) AS revenue
    FROM (SELECT store_id, unnest((SELECT list(month_start) FROM months)) AS month_start
          FROM stores_silver) s
    LEFT JOIN priced o
        ON o.store_id = s.store_id AND date_trunc('month', order_timestamp) = month_start
    GROUP BY ALL)
SELECT m.*,
       sum(m.revenue) OVER (PARTITION BY m.store_id, year(m.month_start) ORDER BY m.month_start)
           AS year_to_date,
       before.revenue AS prior_year_revenue
FROM monthly m LEFT JOIN monthly before
    ON before.store_id = m.store_id AND before.month_start = m.month_start - INTERVAL 1 YEAR
"""

SALES_CUBE = f"""{with_orders("stores", "products")}
SELECT grouping(order_year, province, product_category, sales_channel)::INT AS rolled_up,
       order_year, province AS store_province, product_category, sales_channel,
       count(*) AS order_count, count(DISTINCT customer_id) AS buyers, sum(order_amount) AS revenue
FROM priced LEFT JOIN stores_silver USING (store_id) LEFT JOIN products_silver USING (product_id)
GROUP BY CUBE (order_year, province, product_category, sales_channel) HAVING count(*) > 0
"""

CUSTOMER_PROFILE = f"""{with_orders("customers", "products")},
channels AS (
    SELECT DISTINCT ON (customer_id) customer_id, sales_channel AS top_channel
    FROM priced WHERE sales_channel IS NOT NULL
    GROUP BY customer_id, sales_channel ORDER BY count(*) DESC, sales_channel),
categories AS (
    SELECT DISTINCT ON (customer_id) customer_id, product_category AS top_category
    FROM priced JOIN products_silver USING (product_id) WHERE product_category IS NOT NULL
    GROUP BY customer_id, product_category ORDER BY count(*) DESC, product_category)
SELECT customer_id, full_name, province, is_loyalty_member, count(order_id) AS order_count,
       coalesce(sum(order_amount), 0) AS revenue, count(DISTINCT store_id) AS stores_visited,
       min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at,
       top_channel, top_category
FROM customers_silver LEFT JOIN priced USING (customer_id)
LEFT JOIN channels USING (customer_id) LEFT JOIN categories USING (customer_id)
GROUP BY ALL
"""

CUSTOMER_RFM_SCORES = f"""{with_orders()},
buyers AS (
    SELECT customer_id, (DATE '2026-01-01' - max(order_timestamp)::DATE)::INT AS recency_days,
           count(*) AS order_count, sum(order_amount) AS revenue
    FROM priced WHERE order_timestamp < DATE '2026-01-01' GROUP BY customer_id)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY round(revenue, 2)) - 1) // count(*) OVER ())::INT
           AS monetary_score
FROM buyers
"""

COHORT_RETENTION = f"""{with_orders("customers")},
members AS (
    SELECT customer_id, date_trunc('month', registration_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers_silver)
SELECT cohort_month, date_diff('month', cohort_month, order_timestamp::DATE)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention, sum(order_amount) AS revenue
FROM members JOIN priced USING (customer_id)
WHERE months_since >= 0 GROUP BY cohort_month, months_since, cohort_size
"""

STOCK_VALUE_BY_STORE = f"""{with_sources("inventory", "products", "stores")}
SELECT store_id, product_category, store_name, count(*) AS products,
       count(*) FILTER (available_quantity = 0) AS out_of_stock,
       sum(available_quantity)::BIGINT AS units,
       coalesce(sum(available_quantity) FILTER (unit_price IS NULL), 0)::BIGINT AS unpriced_units,
       coalesce(sum(available_quantity * unit_price), 0) AS stock_value
FROM inventory_silver
LEFT JOIN products_silver USING (product_id) LEFT JOIN stores_silver USING (store_id)
GROUP BY ALL
"""

STOCK_DAYS_OF_COVER = f"""{with_sources("inventory", "sales")},
on_hand AS (SELECT product_id, sum(available_quantity) AS units FROM inventory_silver GROUP BY 1),
recent AS (
    SELECT product_id, count(*) AS sold,
           count(DISTINCT store_id) FILTER (coalesce(available_quantity, 0) = 0) AS uncovered
    FROM sales_silver LEFT JOIN inventory_silver USING (product_id, store_id)
    WHERE order_timestamp >= DATE '2025-10-03' AND order_timestamp < DATE '2026-01-01' GROUP BY 1)
SELECT product_id, coalesce(units, 0)::BIGINT AS units_on_hand, coalesce(sold, 0) AS recent_orders,
       units_on_hand * 90 / sold AS days_of_cover, coalesce(uncovered, 0) AS uncovered_stores
FROM on_hand FULL JOIN recent USING (product_id)
"""

STOCKOUT_PERIODS = f"""{with_sources("inventory", "sales")},
zeros AS (
    SELECT product_id, store_id, ingestion_time,
           min(ingestion_time) FILTER (available_quantity > 0) OVER (
               PARTITION BY product_id, store_id ORDER BY ingestion_time DESC) AS ended_at
    FROM inventory_history QUALIFY available_quantity = 0),
periods AS (
    SELECT product_id, store_id, min(ingestion_time) AS started_at, ended_at,
           count(*) AS zero_counts
    FROM zeros GROUP BY ALL),
during AS (
    SELECT p.product_id, p.store_id, p.started_at, count(*) AS placed
    FROM sales_silver s ASOF JOIN periods p
        ON s.product_id = p.product_id AND s.store_id = p.store_id AND order_timestamp >= started_at
    WHERE ended_at IS NULL OR order_timestamp < ended_at GROUP BY ALL)
SELECT periods.*, coalesce(placed, 0) AS orders_during
FROM periods LEFT JOIN during USING (product_id, store_id, started_at)
"""

STOCK_MONTH_END_LEVELS = f"""{with_sources("inventory")}, {_MONTHS_CTE},
shelves AS (
    SELECT product_id, store_id, month_start,
           arg_max(available_quantity, ingestion_time) AS quantity
    FROM inventory_history JOIN months ON ingestion_time < month_start + INTERVAL 1 MONTH
    GROUP BY ALL)
SELECT store_id, month_start, count(*) AS products, count(*) FILTER (quantity = 0) AS out_of_stock,
       sum(quantity)::BIGINT AS units
FROM shelves GROUP BY ALL
"""
