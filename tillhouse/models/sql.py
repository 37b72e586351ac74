"""DuckDB SQL reference implementations of the models with exact results, used by the tests."""

from tillhouse.plans.silver.sql import EMAIL_CHECK, silver_columns, with_sources
from tillhouse.reports.sql import with_orders

CUSTOMER_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, lower(trim(email_address, ' ')) AS address FROM bronze_customers
    WHERE customer_id IS NOT NULL AND ingestion_time > TIMESTAMP '1900-01-01'),
ties AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY address) AS b
    FROM uses WHERE {EMAIL_CHECK.format("address")}),
links AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached(customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM uses
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id WHERE origin < b)
SELECT customer_id, min(origin) AS person_id, count(*) OVER (PARTITION BY person_id) AS cluster_size
FROM reached GROUP BY customer_id
"""

_LATEST_DETAILS_SQL = ", ".join(
    f"""first({name} ORDER BY ingestion_time DESC, people.customer_id DESC)
        FILTER ({name}::VARCHAR <> '') AS {name}"""
    for name in silver_columns("customers").split(", ")[1:-1]
)

CUSTOMER_GOLDEN_RECORDS = f"""{with_orders("customers")},
people AS ({CUSTOMER_IDENTITY_CLUSTERS}),
details AS (
    SELECT person_id, cluster_size AS customer_ids, {_LATEST_DETAILS_SQL},
           max(ingestion_time) AS updated_at
    FROM people JOIN customers_silver c ON c.customer_id = people.customer_id::VARCHAR
    GROUP BY person_id, cluster_size),
spending AS (
    SELECT person_id, count(order_id) AS order_count, coalesce(sum(order_amount), 0) AS revenue
    FROM people LEFT JOIN priced o ON o.customer_id = people.customer_id::VARCHAR
    GROUP BY person_id)
SELECT * FROM details JOIN spending USING (person_id)
"""

FREQUENT_PRODUCT_SETS = f"""{with_sources("sales")},
contents AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, store_id, order_timestamp) AS checkout,
           product_id
    FROM sales_silver),
total AS (SELECT count(DISTINCT checkout) FROM contents),
items AS (SELECT *, count(*) OVER (PARTITION BY product_id) / (FROM total) AS share FROM contents),
subsets AS (
    WITH RECURSIVE grown(checkout, members, expected) AS (
        SELECT checkout, [product_id], share FROM items
        UNION ALL
        SELECT checkout, members || [product_id], expected * share
        FROM grown JOIN items USING (checkout) WHERE product_id > members[-1] AND len(members) < 4)
    FROM grown)
SELECT members[1] AS product_1, members[2] AS product_2, members[3] AS product_3,
       members[4] AS product_4, len(members)::INT AS set_size, count(*) AS checkouts,
       count(*) / (FROM total) / any_value(expected) AS lift
FROM subsets WHERE len(members) > 1 GROUP BY members HAVING count(*) >= 5
"""

STORE_SALES_FORECAST = f"""{with_orders("stores")},
calendar AS (
    SELECT store_id,
           unnest(range(DATE '2022-01-01', DATE '2026-01-29', INTERVAL 1 DAY))::DATE AS day
    FROM stores_silver),
daily AS (
    SELECT c.store_id, dayofweek(day) AS weekday, day - DATE '2022-01-01' AS x,
           coalesce(sum(order_amount), 0) AS y
    FROM calendar c LEFT JOIN priced o ON o.store_id = c.store_id AND order_timestamp::DATE = day
    WHERE day < DATE '2026-01-01' GROUP BY ALL),
means AS (SELECT store_id, weekday, avg(x) AS mean_x, avg(y) AS mean_y FROM daily GROUP BY ALL),
slopes AS (
    SELECT store_id, sum((x - mean_x) * y) / sum((x - mean_x) ^ 2) AS slope
    FROM daily JOIN means USING (store_id, weekday) GROUP BY store_id)
SELECT store_id, day AS forecast_date,
       greatest(mean_y + slope * (day - DATE '2022-01-01' - mean_x), 0) AS forecast_revenue
FROM calendar JOIN slopes USING (store_id) JOIN means USING (store_id)
WHERE day >= DATE '2026-01-01' AND weekday = dayofweek(day)
"""
