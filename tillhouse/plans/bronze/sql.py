"""DuckDB SQL reference implementations of the bronze queries, used by the tests."""

from tillhouse.plans.silver.sql import for_each_source, with_sources

_FIELDS = [
    "order_id",
    "customer_id",
    "product_id",
    "store_id",
    "order_amount",
    "sales_channel",
    "order_timestamp",
]
_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(_FIELDS))

_WITH_NEW_LINES = f"""
WITH new_files AS (
    FROM landing_files
    WHERE file_name NOT IN (SELECT file_name FROM file_tracking WHERE status = 'Loaded')),
all_lines AS (
    SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)) AS lines
          FROM new_files)),
new_lines AS (
    SELECT *, regexp_full_match(line, '{_LINE_PATTERN}') AS is_good
    FROM all_lines WHERE line_no > 1 AND line <> '')
"""

_UNQUOTED_FIELDS = ", ".join(
    f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '')
        AS {name}""" for name in _FIELDS
)

SALES_LANDING_TO_BRONZE = f"""{_WITH_NEW_LINES}
SELECT {_UNQUOTED_FIELDS}, TIMESTAMP '2026-01-02' AS ingestion_time, file_name
FROM (SELECT file_name, regexp_extract(line, '^{_LINE_PATTERN}$', {_FIELDS}) AS f
      FROM new_lines WHERE is_good)
"""

LANDING_MALFORMED_LINES = f"""{_WITH_NEW_LINES}
SELECT file_name, line_no, line FROM new_lines WHERE NOT is_good
"""

FILE_TRACKING_UPDATE = f"""{_WITH_NEW_LINES},
outcomes AS (
    SELECT file_name,
           CASE WHEN file_name IN (SELECT file_name FROM file_tracking WHERE status = 'Loaded')
                    THEN 'already_loaded'
                WHEN file_name NOT IN (SELECT file_name FROM landing_files) THEN 'lost'
                WHEN file_name IN (SELECT file_name FROM file_tracking) THEN 'retried'
                ELSE 'new' END AS outcome
    FROM (SELECT file_name FROM landing_files UNION SELECT file_name FROM file_tracking))
SELECT file_name, outcome,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM file_tracking) t
        WHERE t.file_name = o.file_name) AS earlier_attempts,
       CASE WHEN outcome IN ('new', 'retried') THEN
           (SELECT count(*) FROM new_lines l WHERE l.file_name = o.file_name AND is_good)
       END AS good_lines,
       CASE WHEN outcome IN ('new', 'retried') THEN
           (SELECT count(*) FROM new_lines l WHERE l.file_name = o.file_name AND NOT is_good)
       END AS malformed_lines
FROM outcomes o
"""

_UNSTAMPED_KEYS = """
SELECT '{name}' AS source_name, {reported_key},
       count(*) - count(ingestion_time) AS unstamped_rows,
       count(ingestion_time) > 0 AS has_stamped_row
FROM {name}_rows GROUP BY {keys} HAVING unstamped_rows > 0
"""

UNSTAMPED_ROWS_QUARANTINE = f"{with_sources()} {for_each_source(_UNSTAMPED_KEYS)}"
