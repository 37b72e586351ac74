"""DuckDB reference implementations of the silver queries, used to verify the Spark results.

The SQL shares no code with the Spark jobs. Other packages build their reference queries on
``with_sources``.
"""

from typing import NamedTuple


class _SourceSpec(NamedTuple):
    keys: str
    cleaned: dict[str, str]
    checks: dict[str, str]


_WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_NOT_NULL_CHECK = "{} IS NOT NULL"

EMAIL_CHECK = "regexp_full_match({}, '[A-Za-z0-9+_.-]+@[A-Za-z0-9.-]+')"


def _read(expr: str, pattern: str, sql_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {sql_type}) END"


def parse_integer_sql(column: str, sql_type: str = "INTEGER") -> str:
    return _read(f"trim({column}, {_WHITE_SPACE})", "[+-]?[0-9]+", sql_type)


def _parse_double_sql(expr: str) -> str:
    stripped = rf"regexp_replace(trim({expr}, {_WHITE_SPACE}), '([0-9.])[dDfF]$', '\1')"
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?"
    return _read(
        stripped, f"(?i){decimal_pattern}|nan|[+-]?inf|[+-]?infinity", "DOUBLE"
    )


def _parse_date_sql(column: str, separator: str) -> str:
    pattern = separator.join(["[0-9]{4}", "[0-9]{2}", "[0-9]{2}"])
    trimmed = f"trim({column}, ' ')"
    return f"CASE WHEN {trimmed} NOT LIKE '0000%' THEN {_read(trimmed, pattern, 'DATE')} END"


def _parse_epoch_millis_sql(column: str) -> str:
    millis = parse_integer_sql(column, "BIGINT")
    return f"""CASE WHEN {millis} BETWEEN epoch_ms(TIMESTAMP '0001-01-01')
        AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999') THEN epoch_ms({millis}) END"""


def _parse_iso_timestamp_sql(column: str) -> str:
    pattern = (
        r"^(\d{4}-\d\d?-\d\d?)(?:[T ]([01]?\d|2[0-3]):([0-5]?\d)(?::([0-5]?\d)(?:\.(\d+))?)?"
        r"(?:Z|([+-])(\d\d?)(?::?([0-5]?\d))?)?)?$"
    )
    group_names = ["day", "h", "m", "s", "fraction", "sign", "zone_h", "zone_m"]
    parts = (
        f"regexp_extract(trim({column}, {_WHITE_SPACE}), '{pattern}', {group_names})"
    )
    timestamp_expr = """try_cast(p.day AS DATE) + to_hours(('0' || p.h)::INT) + to_minutes(('0' || p.m)::INT)
        + to_seconds(('0' || p.s)::INT) + to_microseconds(rpad(p.fraction, 6, '0')::INT)
        - to_minutes((p.sign || '1')::INT
                     * (('0' || p.zone_h)::INT * 60 + ('0' || p.zone_m)::INT))"""
    return f"[t FOR t IN [{timestamp_expr} FOR p IN [{parts}]] IF year(t) BETWEEN 1 AND 9999][1]"


def _trim_columns_sql(*columns: str) -> dict[str, str]:
    return {column: f"trim({column}, ' ')" for column in columns}


def _initcap_sql(expr: str) -> str:
    words = f"string_split(lower(trim({expr}, ' ')), ' ')"
    return f"array_to_string([upper(word[1]) || word[2:] FOR word IN {words}], ' ')"


_SOURCES = {
    "customers": _SourceSpec(
        "customer_id",
        {
            "customer_id": "customer_id::VARCHAR",
            "full_name": _initcap_sql("full_name"),
            "email_address": "lower(trim(email_address, ' '))",
            "city": _initcap_sql("regexp_replace(city, '[0-9]', '', 'g')"),
            "province": """CASE upper(trim(province, ' ')) WHEN 'ONTARIO' THEN 'ON'
                WHEN '??' THEN NULL ELSE upper(trim(province, ' ')) END""",
            "registration_date": f"""coalesce(
                {_parse_date_sql("registration_date", "-")}, {_parse_date_sql("registration_date", "/")})""",
            "is_loyalty_member": """CASE WHEN is_loyalty_member IN ('1', 'true', 'Y', 'y') THEN true
                WHEN is_loyalty_member IN ('0', 'false', 'N', 'n') THEN false END""",
        },
        {
            "customer_id": _NOT_NULL_CHECK,
            "full_name": _NOT_NULL_CHECK,
            "email_address": EMAIL_CHECK,
            "registration_date": _NOT_NULL_CHECK,
        },
    ),
    "products": _SourceSpec(
        "product_id",
        {
            **_trim_columns_sql(
                "product_id", "product_name", "product_category", "brand"
            ),
            "unit_price": _read(
                "replace(unit_price, 'CAD ', '')", r"[0-9]+\.?[0-9]*|\.[0-9]+", "DOUBLE"
            ),
            "is_active_flag": f"""CASE {_parse_double_sql("is_active_flag")}
                WHEN 1 THEN true WHEN 0 THEN false END""",
        },
        dict.fromkeys(
            ["product_id", "product_name", "unit_price", "is_active_flag"],
            _NOT_NULL_CHECK,
        ),
    ),
    "stores": _SourceSpec(
        "store_id",
        {
            **_trim_columns_sql("store_id", "store_name"),
            "store_type": "lower(trim(store_type, ' '))",
            **_trim_columns_sql("city", "province", "store_manager_name"),
        },
        dict.fromkeys(["store_id", "store_name", "store_type"], _NOT_NULL_CHECK),
    ),
    "inventory": _SourceSpec(
        "product_id, store_id",
        {
            **_trim_columns_sql("inventory_id", "product_id", "store_id"),
            "available_quantity": parse_integer_sql("available_quantity"),
            "inventory_status": "lower(trim(inventory_status, ' '))",
            "last_restock_date": f"""coalesce(
                {_parse_epoch_millis_sql("last_restock_date")}, {_parse_date_sql("last_restock_date", "-")}::TIMESTAMP)""",
        },
        {
            **dict.fromkeys(
                ["inventory_id", "product_id", "store_id"], _NOT_NULL_CHECK
            ),
            "available_quantity": "{} >= 0",
        },
    ),
    "sales": _SourceSpec(
        "order_id",
        {
            **_trim_columns_sql("order_id", "customer_id", "product_id", "store_id"),
            "order_amount": _parse_double_sql("replace(order_amount, ',', '')"),
            "sales_channel": "lower(trim(sales_channel, ' '))",
            "order_timestamp": f"""coalesce(
                {_parse_epoch_millis_sql("order_timestamp")}, {_parse_iso_timestamp_sql("order_timestamp")})""",
        },
        {
            **dict.fromkeys(
                ["order_id", "customer_id", "product_id", "store_id"], _NOT_NULL_CHECK
            ),
            "order_amount": "{} > 0",
            "order_timestamp": _NOT_NULL_CHECK,
        },
    ),
}


def version_order_sql(source_name: str) -> str:
    """Return the latest-first ORDER BY list for a source's ``_rows`` and ``_read`` CTEs."""
    tiebreakers = [
        f"raw_{column} DESC NULLS LAST" for column in _SOURCES[source_name].cleaned
    ]
    return ", ".join(["ingestion_time DESC", *tiebreakers])


def silver_columns(source_name: str) -> str:
    return ", ".join([*_SOURCES[source_name].cleaned, "ingestion_time"])


def _source_ctes(name: str) -> str:
    keys, cleaning_exprs, checks = _SOURCES[name]
    raw_columns = ", ".join(f"{column} AS raw_{column}" for column in cleaning_exprs)
    cleaned_columns = ", ".join(
        f"{expr} AS {column}" for column, expr in cleaning_exprs.items()
    )
    reject_cases = " ".join(
        f"WHEN ({check.format(column)}) IS NOT TRUE THEN '{column}'"
        for column, check in checks.items()
    )
    columns = silver_columns(name)
    order_by = version_order_sql(name)
    return f"""
    {name}_rows AS (
        SELECT *, CASE {reject_cases} END AS reject_reason
        FROM (SELECT {raw_columns}, {cleaned_columns}, ingestion_time FROM bronze_{name})),
    {name}_read AS (SELECT * FROM {name}_rows WHERE ingestion_time > TIMESTAMP '1900-01-01'),
    {name}_latest AS (
        SELECT {columns}, reject_reason FROM {name}_read
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1),
    {name}_silver AS (SELECT {columns} FROM {name}_latest WHERE reject_reason IS NULL),
    {name}_versions AS (
        SELECT {columns}, reject_reason FROM {name}_read
        QUALIFY row_number() OVER (PARTITION BY {keys}, ingestion_time ORDER BY {order_by}) = 1),
    {name}_history AS (SELECT {columns} FROM {name}_versions WHERE reject_reason IS NULL),
    {name}_mark AS (
        SELECT coalesce(max(last_watermark_value), TIMESTAMP '1900-01-01') AS mark
        FROM control_table WHERE source_name = '{name}'),
    {name}_runs AS (
        SELECT run_no, {columns}, reject_reason
        FROM (SELECT *, if(ingestion_time > (FROM {name}_mark), 2, 1) AS run_no
              FROM {name}_rows WHERE ingestion_time IS NOT NULL)
        QUALIFY row_number() OVER (PARTITION BY run_no, {keys} ORDER BY {order_by}) = 1),
    {name}_first_run AS (
        SELECT {columns} FROM {name}_runs WHERE run_no = 1 AND reject_reason IS NULL),
    {name}_second_run AS (
        SELECT {columns} FROM {name}_runs WHERE run_no = 2 AND reject_reason IS NULL),
    {name}_merged AS (
        FROM {name}_second_run
        UNION ALL FROM {name}_first_run ANTI JOIN {name}_second_run USING ({keys}))"""


def with_sources(*source_names: str) -> str:
    """Build a WITH clause defining these CTEs for each given source (all five by default).

    ``_rows``: every bronze row with its raw values, cleaned values and reject reason.
    ``_read``: the rows with an ingestion time after 1900-01-01.
    ``_latest``: the latest version per key; ``_silver``: its valid rows.
    ``_versions``: one version per key and ingestion time; ``_history``: its valid rows.
    ``_mark``: the stored watermark; ``_runs``: the latest version per key on each side of it.
    ``_first_run``, ``_second_run``: each run's valid rows; ``_merged``: silver after both runs.
    """
    return "WITH " + ",".join(_source_ctes(name) for name in source_names or _SOURCES)


def for_each_source(template: str) -> str:
    """Union a SELECT template over all sources, filling in ``{name}`` and the key placeholders."""
    selects = []
    for name, source in _SOURCES.items():
        first_key, _, second_key = source.keys.partition(", ")
        selects.append(
            template.format(
                name=name,
                keys=source.keys,
                raw_keys=", ".join(f"raw_{key}" for key in source.keys.split(", ")),
                reported_key=f"{first_key} AS record_key, {second_key or 'NULL::VARCHAR'} AS store_key",
            )
        )
    return " UNION ALL ".join(f"({select})" for select in selects)


CUSTOMERS_SILVER_LOAD = f"{with_sources('customers')} SELECT * FROM customers_silver"
PRODUCTS_SILVER_LOAD = f"{with_sources('products')} SELECT * FROM products_silver"
STORES_SILVER_LOAD = f"{with_sources('stores')} SELECT * FROM stores_silver"
INVENTORY_SILVER_LOAD = f"{with_sources('inventory')} SELECT * FROM inventory_silver"
SALES_SILVER_LOAD = f"{with_sources('sales')} SELECT * FROM sales_silver"

CUSTOMERS_SILVER_MERGE = f"{with_sources('customers')} SELECT * FROM customers_merged"
PRODUCTS_SILVER_MERGE = f"{with_sources('products')} SELECT * FROM products_merged"
STORES_SILVER_MERGE = f"{with_sources('stores')} SELECT * FROM stores_merged"
INVENTORY_SILVER_MERGE = f"{with_sources('inventory')} SELECT * FROM inventory_merged"
SALES_SILVER_MERGE = f"{with_sources('sales')} SELECT * FROM sales_merged"


def _quarantine_sql(source_name: str) -> str:
    return f"{with_sources(source_name)} SELECT * FROM {source_name}_runs WHERE reject_reason IS NOT NULL"


CUSTOMERS_QUARANTINE = _quarantine_sql("customers")
PRODUCTS_QUARANTINE = _quarantine_sql("products")
STORES_QUARANTINE = _quarantine_sql("stores")
INVENTORY_QUARANTINE = _quarantine_sql("inventory")
SALES_QUARANTINE = _quarantine_sql("sales")

PRODUCTS_MERGE_ALL_CLEANED = f"""{with_sources("products")}
SELECT {silver_columns("products")} FROM products_runs earlier
WHERE NOT EXISTS (
    FROM products_runs later
    WHERE later.product_id = earlier.product_id AND later.run_no > earlier.run_no)
"""

SALES_MERGE_CHANGES = f"""{with_sources("sales")},
compared AS (
    SELECT n.order_id, o.order_id IS NULL AS is_new, o.order_amount AS old_amount,
           n.order_amount AS new_amount, n.ingestion_time,
           concat_ws(',',
               if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
               if(o.product_id IS DISTINCT FROM n.product_id, 'product_id', NULL),
               if(o.store_id IS DISTINCT FROM n.store_id, 'store_id', NULL),
               if(o.order_amount IS DISTINCT FROM n.order_amount, 'order_amount', NULL),
               if(o.sales_channel IS DISTINCT FROM n.sales_channel, 'sales_channel', NULL),
               if(o.order_timestamp IS DISTINCT FROM n.order_timestamp, 'order_timestamp', NULL)
           ) AS differing
    FROM sales_second_run n LEFT JOIN sales_first_run o ON o.order_id = n.order_id)
SELECT order_id,
       CASE WHEN is_new THEN 'insert' WHEN differing <> '' THEN 'update' ELSE 'unchanged' END
           AS change_type,
       if(change_type = 'update', differing, NULL) AS changed_columns,
       old_amount, new_amount, ingestion_time
FROM compared
"""

SALES_LOOKBACK_RELOAD = f"""{with_sources("sales")},
overlapping AS (
    SELECT *, 1 AS run_no FROM sales_rows WHERE ingestion_time <= (FROM sales_mark) - INTERVAL 3 DAY
    UNION ALL
    SELECT *, 2 FROM sales_rows WHERE ingestion_time > (FROM sales_mark) - INTERVAL 7 DAY),
kept AS (
    FROM overlapping
    QUALIFY row_number() OVER (PARTITION BY run_no, order_id ORDER BY {version_order_sql("sales")}) = 1)
SELECT {silver_columns("sales")},
       ingestion_time > (FROM sales_mark) - INTERVAL 3 DAY AND ingestion_time <= (FROM sales_mark)
           AS recovered
FROM kept WHERE reject_reason IS NULL
QUALIFY run_no = max(run_no) OVER (PARTITION BY order_id)
"""

SALES_BACKFILL_BY_DAY = f"""{with_sources("sales")},
daily AS (
    FROM sales_read
    QUALIFY row_number() OVER (
        PARTITION BY order_id, ingestion_time::DATE ORDER BY {version_order_sql("sales")}) = 1)
SELECT {silver_columns("sales")},
       min(ingestion_time::DATE) OVER same_order AS first_loaded_on,
       count(*) OVER same_order AS load_days
FROM daily WHERE reject_reason IS NULL
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY ingestion_time = max(ingestion_time) OVER same_order
"""

INVENTORY_BATCH_PREVIEW = f"""{with_sources("inventory")}
SELECT row_number() OVER (
           ORDER BY ingestion_time DESC, product_id NULLS LAST, store_id NULLS LAST
       )::INT AS rank_no,
       {silver_columns("inventory")}, reject_reason IS NULL AS accepted
FROM inventory_runs WHERE run_no = 2
QUALIFY rank_no <= 100
"""

CUSTOMERS_REJECTED_DIFFERENCE = f"""{with_sources("customers")}
SELECT {silver_columns("customers")} FROM customers_latest
WHERE {EMAIL_CHECK.format("email_address")} AND registration_date IS NOT NULL
  AND (customer_id IS NULL OR full_name IS NULL)
"""

_AMOUNT_WITHOUT_CURRENCY = (
    rf"regexp_replace(trim(raw_order_amount, {_WHITE_SPACE}), '^(\$|CAD )', '')"
)
_DAY_FIRST_TIME = rf"""regexp_replace(trim(raw_order_timestamp, {_WHITE_SPACE}),
    '^(\d\d)/(\d\d)/(\d{{4}}) (\d\d:\d\d)$', '\3-\2-\1 \4')"""

SALES_QUARANTINE_REPLAY = f"""{with_sources("sales")},
quarantined AS (
    SELECT *, if(ingestion_time > (FROM sales_mark), 2, 1) AS run_no FROM sales_rows
    WHERE ingestion_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingestion_time > (FROM sales_mark), order_id
                               ORDER BY {version_order_sql("sales")}) = 1 AND reject_reason IS NOT NULL),
reread AS (
    SELECT run_no, order_id, ingestion_time,
           {_parse_double_sql(f"replace({_AMOUNT_WITHOUT_CURRENCY}, ',', '')")} AS amount,
           coalesce(order_timestamp, {_parse_iso_timestamp_sql(_DAY_FIRST_TIME)}) AS placed,
           CASE WHEN reject_reason LIKE '%id' THEN reject_reason
                WHEN (amount > 0) IS NOT TRUE THEN 'order_amount'
                WHEN placed IS NULL THEN 'order_timestamp' END AS reason
    FROM quarantined)
SELECT run_no, order_id, amount AS order_amount, placed AS order_timestamp, r.ingestion_time,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN s.ingestion_time > r.ingestion_time
              OR run_no < max(run_no) FILTER (reason IS NULL) OVER (PARTITION BY order_id)
                THEN 'superseded'
            WHEN s.ingestion_time IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
       reason AS reject_reason
FROM reread r LEFT JOIN sales_merged s USING (order_id)
"""
