"""DuckDB reference SQL that gives the expected results of this package's queries in tests."""

from tallyhouse.schema import LINE_COLUMNS
from tallyhouse.sources.crosscheck import LINE_FIELDS

_CLOCK = "([01][0-9]|2[0-3]):[0-5][0-9]"
_ISO = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    f"([ T]{_CLOCK}:[0-5][0-9]([.][0-9]{{1,6}})?(Z|[+-][0-9]{{2}}:[0-9]{{2}})?)?"
)
_REQUIRED = str(list(LINE_COLUMNS))
_STATUS_OK = "status IN ('completed', 'cancelled', 'pending')"
_LATEST_FIRST = """updated_at DESC, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
    quantity DESC, unit_price DESC, currency DESC NULLS LAST, country DESC NULLS LAST, status DESC"""

STORED_FIELDS = """order_id::BIGINT AS order_id, order_line_id::BIGINT AS order_line_id, order_ts,
    customer_id::BIGINT AS customer_id, product_id::BIGINT AS product_id, quantity::INT AS quantity,
    round(unit_price, 2)::DECIMAL(12, 2) AS unit_price, currency, country, status, updated_at"""


def _parse_number_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]{{1,19}}([.][0-9]{{1,18}})? *')
        THEN try_cast(trim({text}, ' ') AS DECIMAL(38, 18)) END"""


def _parse_time_sql(text: str) -> str:
    return f"""CASE WHEN regexp_full_match({text}, ' *{_ISO} *') AND trim({text}) NOT LIKE '0000%'
        THEN try_cast(regexp_replace(trim({text}), '(Z|[+-][0-9]+:[0-9]+)$', '') AS TIMESTAMP) END"""


def _fits_integer_sql(value: str, bits: int) -> str:
    limit = 2 ** (bits - 1)
    return f"{value} = floor({value}) AND floor({value})::HUGEINT BETWEEN {-limit} AND {limit - 1}"


def _build_cleaning_ctes(source_query: str) -> str:
    """Build the CTEs that clean the rows of ``source_query``, which must include batch and record_id."""
    return f"""
parsed AS (
    SELECT batch, record_id, {_parse_number_sql("order_id")} AS order_id,
        {_parse_number_sql("order_line_id")} AS order_line_id, {_parse_time_sql("order_ts")} AS order_ts,
        {_parse_number_sql("customer_id")} AS customer_id, {_parse_number_sql("product_id")} AS product_id,
        {_parse_number_sql("quantity")} AS quantity, {_parse_number_sql("unit_price")} AS unit_price,
        nullif(currency, '') AS currency, nullif(country, '') AS country,
        nullif(status, '') AS status, {_parse_time_sql("updated_at")} AS updated_at
    FROM ({source_query})),
passing AS (
    SELECT *, coalesce(
        {_fits_integer_sql("order_id", 64)} AND {_fits_integer_sql("order_line_id", 64)}
        AND {_fits_integer_sql("customer_id", 64)} AND {_fits_integer_sql("product_id", 64)}
        AND {_fits_integer_sql("quantity", 32)} AND unit_price < 9999999999.995
        AND length(currency) <= 3 AND length(country) <= 64, false) AS valid
    FROM parsed
    WHERE {_STATUS_OK} AND quantity > 0 AND unit_price > 0
        AND order_ts IS NOT NULL AND updated_at IS NOT NULL),
kept AS (
    SELECT * FROM passing
    QUALIFY row_number() OVER (
        PARTITION BY batch, order_id, order_line_id, order_ts ORDER BY {_LATEST_FIRST}, record_id) = 1),
loaded AS MATERIALIZED (SELECT * FROM kept QUALIFY bool_and(valid) OVER (PARTITION BY batch))"""


def _parse_formatted_time_sql(text: str) -> str:
    trimmed = f"trim({text}, ' ')"
    return f"""CASE
        WHEN coalesce({text}, '') = '' THEN {{'time': NULL::TIMESTAMP, 'form': 'missing'}}
        WHEN regexp_full_match({trimmed}, '[0-9]{{2}}[.][0-9]{{2}}[.][0-9]{{4}} {_CLOCK}:[0-5][0-9]')
            THEN {{'time': try_strptime({trimmed}, '%d.%m.%Y %H:%M:%S'), 'form': 'day_first'}}
        WHEN regexp_full_match({trimmed}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} {_CLOCK}')
            THEN {{'time': try_strptime({trimmed}, '%m/%d/%Y %H:%M'), 'form': 'month_first'}}
        WHEN regexp_full_match({trimmed}, '[0-9]{{10}}')
            THEN {{'time': make_timestamp(try_cast({trimmed} AS BIGINT) * 1000000), 'form': 'epoch'}}
        ELSE {{'time': {_parse_time_sql(text)}, 'form': 'iso'}} END"""


_SPLIT_FILES = r"""
file_records AS (
    SELECT file_id, list_filter(
        list_transform(
            regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^"\n])+'),
            lambda record: regexp_replace(record, '\r$', '')),
        lambda record: record <> '') AS records
    FROM order_files),
file_fields AS (
    SELECT file_id, list_transform(records, lambda record: list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
    )) AS records
    FROM file_records)"""

_BOUND_FIELDS = ", ".join(
    f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
    for name in LINE_COLUMNS
)

FIELDS_BY_HEADER = f"""
WITH {_SPLIT_FILES}
SELECT file_id, {_BOUND_FIELDS}
FROM (SELECT file_id, records[1] AS header, unnest(records[2:]) AS fields FROM file_fields)
"""

NIGHTLY_CLEANING = _build_cleaning_ctes("SELECT *, load_date AS batch FROM order_feed")
_BACKLOG_CLEANING = _build_cleaning_ctes("SELECT *, 0 AS batch FROM order_feed")
_FILE_CLEANING = _build_cleaning_ctes(
    f"SELECT *, file_id AS batch, 0 AS record_id FROM ({FIELDS_BY_HEADER})"
)

HEADER_DRIFT = f"""
WITH {_SPLIT_FILES},
compared AS (
    SELECT file_id, coalesce(records[1], []) AS header,
        list_filter({_REQUIRED}, lambda name: NOT list_contains(header, name)) AS missing,
        list_filter(header, lambda name, place: name <> '' AND NOT list_contains({_REQUIRED}, name)
            AND list_position(header, name) = place) AS extra
    FROM file_fields)
SELECT file_id, coalesce(array_to_string(missing, ','), '') AS missing_columns,
    coalesce(array_to_string(extra, ','), '') AS extra_columns, len(missing) = 0 AS accepted
FROM compared
"""

DUPLICATE_FILES = """
SELECT file_id, load_date, first_value(file_id) OVER same AS original_file_id,
    (load_date - first_value(load_date) OVER same)::INT AS days_after
FROM order_files
WHERE content <> ''
WINDOW same AS (PARTITION BY content ORDER BY load_date, file_id)
QUALIFY row_number() OVER same > 1
"""

LINES_LOADED_FROM_FILES = (
    f"WITH {_FILE_CLEANING} SELECT batch AS file_id, {STORED_FIELDS} FROM loaded"
)

# Error message wording is unspecified, so this returns only the error count.
FILE_OUTCOMES = f"""
WITH {_FILE_CLEANING},
counted AS (
    SELECT *, (SELECT count(*) FROM parsed WHERE batch = file_id) AS source_rows,
        (SELECT count(*) FROM kept WHERE batch = file_id) AS kept_rows,
        (SELECT count(*) FROM kept WHERE batch = file_id AND NOT valid) AS broken
    FROM ({HEADER_DRIFT}))
SELECT file_id, if(accepted AND broken = 0, 'loaded', 'refused') AS outcome, source_rows, kept_rows,
    missing_columns, least(broken, 5)::INT AS errors
FROM counted
"""

RAW_TABLE_AFTER_NIGHTLY_LOADS = f"""
WITH {NIGHTLY_CLEANING}
SELECT * FROM raw_orders UNION ALL SELECT {STORED_FIELDS}, batch FROM loaded
"""

SOURCE_OUTCOMES = f"""
WITH {_BACKLOG_CLEANING}
SELECT 'csv' AS source, (SELECT count(*) FROM parsed) AS source_rows, count(*) AS kept_rows,
    (SELECT count(*) FROM loaded) AS loaded_rows, coalesce(bool_and(valid), true) AS succeeded
FROM kept
UNION ALL SELECT 'synthetic', 5050, 5000, 5000, true
"""

CLEANED_BACKLOG = f"""
WITH {_BACKLOG_CLEANING}, clean AS MATERIALIZED (SELECT * FROM kept WHERE valid)
SELECT {STORED_FIELDS} FROM clean
"""

REJECTION_REASONS = f"""
WITH {NIGHTLY_CLEANING}
SELECT record_id, batch AS load_date, CASE
    WHEN ({_STATUS_OK}) IS NOT TRUE THEN 'bad_status'
    WHEN (quantity > 0) IS NOT TRUE THEN 'bad_quantity'
    WHEN (unit_price > 0) IS NOT TRUE THEN 'bad_price'
    WHEN order_ts IS NULL THEN 'bad_order_ts'
    WHEN updated_at IS NULL THEN 'bad_updated_at'
    WHEN record_id NOT IN (SELECT min(record_id) FROM passing GROUP BY batch, {LINE_FIELDS})
        THEN 'duplicate'
    WHEN record_id NOT IN (SELECT record_id FROM kept) THEN 'superseded'
    WHEN record_id IN (SELECT record_id FROM kept WHERE NOT valid) THEN 'contract' END AS reason
FROM parsed
WHERE reason IS NOT NULL
"""

CONTRACT_VIOLATIONS = f"""
WITH fields AS (
    SELECT record_id, unnest({_REQUIRED}) AS column_name, unnest([{LINE_FIELDS}]) AS text
    FROM order_feed),
parsed AS (
    SELECT *, {_parse_number_sql("text")} AS number, {_parse_time_sql("text")} AS moment,
        column_name LIKE '%id' AS is_id, column_name IN ('quantity', 'unit_price') AS is_measure
    FROM fields)
SELECT record_id, column_name, CASE
    WHEN coalesce(text, '') = '' THEN 'missing'
    WHEN (is_id OR is_measure) AND number IS NULL THEN 'unreadable'
    WHEN column_name IN ('order_ts', 'updated_at') AND moment IS NULL THEN 'unreadable'
    WHEN (is_id OR column_name = 'quantity') AND number <> floor(number) THEN 'not_whole'
    WHEN is_measure AND number <= 0 THEN 'not_positive'
    WHEN is_id AND NOT ({_fits_integer_sql("number", 64)}) THEN 'out_of_range'
    WHEN column_name = 'quantity' AND NOT ({_fits_integer_sql("number", 32)}) THEN 'out_of_range'
    WHEN column_name = 'unit_price' AND number >= 9999999999.995 THEN 'out_of_range'
    WHEN length(text) > MAP {{'currency': 3, 'country': 64, 'status': 16}}[column_name] THEN 'too_long'
    END AS rule
FROM parsed
WHERE rule IS NOT NULL
"""

ROW_COUNTS_PER_STAGE = f"""
WITH {NIGHTLY_CLEANING},
staged AS (
    SELECT *, {_STATUS_OK} AS known, known AND quantity > 0 AND unit_price > 0 AS positive,
        positive AND order_ts IS NOT NULL AND updated_at IS NOT NULL AS timed
    FROM parsed)
SELECT batch AS load_date, count(*) AS source_rows, count(*) FILTER (known) AS after_status,
    count(*) FILTER (positive) AS after_positive,
    count(DISTINCT ({LINE_FIELDS})) FILTER (positive) AS after_duplicates,
    count(DISTINCT ({LINE_FIELDS})) FILTER (timed) AS after_times,
    count(DISTINCT (order_id, order_line_id, order_ts)) FILTER (timed) AS kept_rows
FROM staged
GROUP BY batch
"""

OLDEST_KEPT_RECORDS = f"""
WITH {NIGHTLY_CLEANING}
SELECT batch AS load_date, row_number() OVER (
        PARTITION BY batch ORDER BY updated_at, order_id NULLS LAST, order_line_id NULLS LAST, order_ts
    )::INT AS sample_position, record_id, updated_at, valid
FROM kept
QUALIFY sample_position <= 200
"""

TIMES_WITH_FORMAT = f"""
SELECT record_id, ordered.time AS order_ts,
    if(ordered.time IS NULL AND ordered.form <> 'missing', 'unreadable', ordered.form) AS order_ts_form,
    updated.time AS updated_at,
    if(updated.time IS NULL AND updated.form <> 'missing', 'unreadable', updated.form) AS updated_at_form
FROM (
    SELECT record_id, {_parse_formatted_time_sql("order_ts")} AS ordered, {_parse_formatted_time_sql("updated_at")} AS updated
    FROM order_feed)
"""

COMPARISON_WITH_STORED = f"""
WITH {NIGHTLY_CLEANING},
compared AS (
    SELECT record_id, updated_at, latest,
        {_fits_integer_sql("parsed.order_id", 64)} AND {_fits_integer_sql("parsed.order_line_id", 64)}
        AND order_ts IS NOT NULL AND updated_at IS NOT NULL AS readable
    FROM parsed LEFT JOIN (
        SELECT order_id, order_line_id, order_ts, max(updated_at) AS latest FROM raw_orders GROUP BY ALL
    ) USING (order_id, order_line_id, order_ts))
SELECT record_id, CASE
    WHEN readable IS NOT TRUE THEN 'unreadable' WHEN latest IS NULL THEN 'new'
    WHEN updated_at > latest THEN 'newer' WHEN updated_at = latest THEN 'same' ELSE 'older'
    END AS verdict, CASE WHEN readable THEN latest END AS stored_updated_at
FROM compared
"""

DATABASE_TABLE_AFTER_NIGHTLY_LOADS = f"""
SELECT * EXCLUDE (load_date)
    REPLACE (left(currency, 3) AS currency, left(country, 64) AS country, left(status, 16) AS status)
FROM ({RAW_TABLE_AFTER_NIGHTLY_LOADS})
"""

_NORMALIZED_RECORDS = f"""
    SELECT * REPLACE (({_parse_formatted_time_sql("order_ts")}).time::VARCHAR AS order_ts,
        ({_parse_formatted_time_sql("updated_at")}).time::VARCHAR AS updated_at), 0 AS batch
    FROM quarantined"""

REPLAY_OUTCOMES = f"""
WITH quarantined AS MATERIALIZED (
    WITH {_BACKLOG_CLEANING}
    SELECT * FROM order_feed WHERE record_id NOT IN (SELECT record_id FROM passing WHERE valid)),
recovered AS MATERIALIZED (WITH {_build_cleaning_ctes(_NORMALIZED_RECORDS)} SELECT * FROM passing WHERE valid),
winners AS (
    SELECT * FROM recovered
    QUALIFY row_number() OVER (PARTITION BY order_id, order_line_id, order_ts ORDER BY {_LATEST_FIRST}, record_id) = 1)
SELECT record_id,
    CASE WHEN order_id IS NOT NULL THEN 'loaded'
        WHEN record_id IN (SELECT record_id FROM recovered) THEN 'superseded' ELSE 'still_invalid' END AS outcome,
    {LINE_FIELDS}
FROM (SELECT record_id FROM quarantined) LEFT JOIN (SELECT record_id, {STORED_FIELDS} FROM winners) USING (record_id)
"""
