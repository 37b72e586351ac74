"""DuckDB reference queries that the tests compare with the exact (non-approximate) monitoring views."""

from tillhouse.plans.silver.sql import for_each_source, with_sources

AUDIT_RUN_STATUS = """
WITH run_events AS (SELECT DISTINCT * FROM audit_log WHERE run_id <> ''),
starts AS (
    SELECT DISTINCT ON (run_id) run_id, source_name, pipeline_name, logged_at AS started_at
    FROM run_events WHERE status = 'Started'
    ORDER BY logged_at, source_name DESC NULLS LAST, pipeline_name DESC NULLS LAST),
last_words AS (
    SELECT DISTINCT ON (run_id) run_id, status, error_message,
           if(status IN ('Success', 'Failed'), logged_at, NULL) AS ended_at,
           count(*) FILTER (status = 'Failed') OVER (PARTITION BY run_id) AS failures
    FROM run_events
    ORDER BY logged_at DESC, status = 'Failed' DESC, status = 'Success' DESC, status DESC,
             error_message DESC NULLS LAST)
SELECT run_id, source_name, pipeline_name, status, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1000000 AS duration_seconds,
       failures, error_message
FROM last_words LEFT JOIN starts USING (run_id)
"""

AUDIT_SOURCE_HEALTH = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY started_at, run_id) AS place
    FROM ({AUDIT_RUN_STATUS}) WHERE started_at IS NOT NULL),
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY source_name, status ORDER BY place) AS island
    FROM runs),
streaks AS (
    SELECT *, count(*) OVER (PARTITION BY source_name, status, island) AS streak FROM islands)
SELECT source_name, count(*) AS runs, count(*) FILTER (status = 'Success') AS succeeded,
       count(*) FILTER (status = 'Failed') AS failed,
       count(*) FILTER (status NOT IN ('Success', 'Failed')) AS unfinished,
       arg_max(status, place) AS latest_status,
       max(ended_at) FILTER (status = 'Success') AS last_success_at,
       avg(duration_seconds) FILTER (status = 'Success') AS mean_success_seconds,
       coalesce(max(streak) FILTER (status = 'Failed'), 0) AS longest_failure_streak
FROM streaks GROUP BY source_name
"""

CONTROL_BACKLOG_BY_JOB = f"""
WITH stamps AS ({for_each_source("SELECT '{name}' AS source, ingestion_time FROM bronze_{name}")}),
jobs AS (
    SELECT source_name, pipeline_name,
           coalesce(max(last_watermark_value), TIMESTAMP '1900-01-01') AS watermark,
           count(last_watermark_value) = 0 AS is_default
    FROM control_table GROUP BY ALL)
SELECT *,
       EXISTS (FROM jobs other WHERE other.source_name = j.source_name
                                 AND other.watermark > j.watermark) AS is_stale,
       CASE WHEN source_name IN ('customers', 'products', 'stores', 'inventory', 'sales') THEN
           (SELECT count(*) FROM stamps WHERE source = source_name AND ingestion_time > watermark)
       END AS pending_rows
FROM jobs j
"""

_MONTHLY_REJECT_COUNTS = """
SELECT '{name}' AS source_name, date_trunc('month', ingestion_time)::DATE AS ingestion_month,
       coalesce(reject_reason, 'accepted') AS outcome, count(*) AS row_count,
       row_count / sum(row_count) OVER (PARTITION BY ingestion_month) AS row_share
FROM {name}_read GROUP BY ingestion_month, outcome
"""

REJECT_REASON_TREND = f"{with_sources()} {for_each_source(_MONTHLY_REJECT_COUNTS)}"

_ROW_RECONCILIATION = """
SELECT '{name}' AS source_name, delivered AS bronze_rows, delivered - stamped AS unread_rows,
       stamped - different AS repeated_rows, different - latest AS superseded_rows,
       latest - valid AS rejected_rows, valid AS silver_rows
FROM (SELECT (SELECT count(*) FROM bronze_{name}) AS delivered,
             (SELECT count(*) FROM {name}_read) AS stamped,
             (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}_read)) AS different,
             (SELECT count(*) FROM {name}_latest) AS latest,
             (SELECT count(*) FROM {name}_silver) AS valid)
"""

BRONZE_SILVER_RECONCILIATION = (
    f"{with_sources()} {for_each_source(_ROW_RECONCILIATION)}"
)

_KEY_CONFLICTS = """
SELECT '{name}' AS source_name, {reported_key}, count(DISTINCT row({raw_keys})) AS spellings,
       latest_time, count(*) FILTER (ingestion_time = latest_time) AS tied_rows
FROM (SELECT DISTINCT *, max(ingestion_time) OVER (PARTITION BY {keys}) AS latest_time
      FROM {name}_read WHERE list_count([{keys}]) = len([{keys}]))
GROUP BY {keys}, latest_time HAVING spellings > 1 OR tied_rows > 1
"""

MERGE_KEY_CONFLICTS = f"{with_sources()} {for_each_source(_KEY_CONFLICTS)}"

SALES_QUARANTINE_RECOVERY = f"""{with_sources("sales")},
followed AS (
    SELECT *, lead(ingestion_time) OVER (PARTITION BY order_id ORDER BY ingestion_time) AS next_at,
           count(*) OVER (PARTITION BY order_id) AS versions
    FROM sales_versions WHERE order_id IS NOT NULL)
SELECT order_id, versions, count(*) AS invalid_versions, min(ingestion_time) AS first_rejected_at,
       max(ingestion_time) AS last_rejected_at,
       last(next_at ORDER BY ingestion_time) AS repaired_at,
       arg_max(reject_reason, ingestion_time) AS last_reason
FROM followed WHERE reject_reason IS NOT NULL GROUP BY order_id, versions
"""

SALES_ARRIVAL_LAG = f"""{with_sources("sales")},
arrivals AS (SELECT order_id, min(ingestion_time) AS arrived_at FROM sales_read GROUP BY 1),
lags AS (
    SELECT arrived_at, (epoch_us(arrived_at) - epoch_us(order_timestamp)) / 3600000000 AS lag
    FROM sales_silver JOIN arrivals USING (order_id))
SELECT date_trunc('month', arrived_at)::DATE AS arrival_month, count(*) AS order_count,
       count(*) FILTER (lag > 24) AS late_orders, count(*) FILTER (lag < 0) AS future_orders,
       median(lag) AS median_lag_hours, max(lag) AS max_lag_hours
FROM lags GROUP BY 1
"""

_COLUMN_PROFILES = """
SELECT '{name}' AS source_name, column_name, (SELECT count(*) FROM bronze_{name}) AS row_count,
       (SELECT count(*) FROM bronze_{name}) - count(text) AS null_rows,
       count(*) FILTER (regexp_full_match(text, ' *')) AS blank_rows,
       count(*) FILTER (regexp_matches(text, '^ +[^ ]|[^ ] +$')) AS padded_rows,
       count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length
FROM (SELECT column_name FROM (DESCRIBE bronze_{name}) WHERE column_type = 'VARCHAR')
LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM bronze_{name})
           ON COLUMNS(*) INTO NAME column_name VALUE text) USING (column_name)
GROUP BY column_name
"""

BRONZE_COLUMN_PROFILE = for_each_source(_COLUMN_PROFILES)

_DAILY_VOLUMES = """
WITH counted AS (
    SELECT ingestion_time::DATE AS delivery_date, count(*) AS n FROM bronze_{name}
    WHERE ingestion_time > TIMESTAMP '1900-01-01' GROUP BY 1),
calendar AS (
    SELECT unnest(generate_series(min(delivery_date) - 56, max(delivery_date), INTERVAL 1 DAY))
               ::DATE AS delivery_date
    FROM counted)
SELECT '{name}' AS source_name, delivery_date, coalesce(n, 0) AS row_count,
       median(row_count) OVER (
           PARTITION BY dayofweek(delivery_date) ORDER BY delivery_date
           ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS usual_rows
FROM calendar LEFT JOIN counted USING (delivery_date)
"""

DELIVERY_VOLUME_WATCH = f"""
SELECT *, CASE WHEN row_count = 0 THEN 'missing' WHEN usual_rows = 0 THEN 'usual'
               WHEN 3 * row_count < usual_rows THEN 'low'
               WHEN row_count > 3 * usual_rows THEN 'high' ELSE 'usual' END AS verdict
FROM ({for_each_source(_DAILY_VOLUMES)}) WHERE row_count > 0 OR usual_rows > 0
"""
