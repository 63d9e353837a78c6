"""Naive DuckDB reference queries that give the expected results for the dump report tests."""

_SPLIT_LINES_CTE = """
lines AS (
    SELECT *, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM csv_lines
)"""


def _parse_integer_sql(expr: str, data_type: str = "BIGINT") -> str:
    return rf"if(regexp_full_match({expr}, '[+-]?\d+'), try_cast({expr} AS {data_type}), NULL)"


def _parse_number_sql(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return (
        f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS DOUBLE), NULL)"
    )


def _parse_utc_timestamp_sql(expr: str) -> str:
    return f"make_timestamp(epoch_us(try_strptime({expr}, '%Y-%m-%d %H:%M:%S.%f %z')))"


# Common table expressions that derive the current addresses from the raw lines.
ADDRESSES = f"""{_SPLIT_LINES_CTE},
address_lines AS (
    SELECT file_name, line_no, {_parse_integer_sql("fields[1]")} AS address_id, fields[2] AS address,
           fields[3] AS district, {_parse_integer_sql("fields[4]")} AS city_id, fields[5] AS postal_code,
           {_parse_number_sql("fields[6]")} AS delivery_fee, {_parse_utc_timestamp_sql("fields[7]")} AS last_update,
           CASE WHEN len(fields) <> 7 THEN 'field_count'
                WHEN fields[1] IS NULL OR fields[7] IS NULL THEN 'missing_value'
                WHEN address_id IS NULL OR last_update IS NULL
                  OR (fields[4] IS NOT NULL AND city_id IS NULL)
                  OR (fields[6] IS NOT NULL AND delivery_fee IS NULL) THEN 'bad_value'
           END AS fault
    FROM lines WHERE table_name = 'address' AND line_no > 1
), addresses AS (
    FROM address_lines WHERE fault IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY address_id ORDER BY last_update DESC, file_name DESC, line_no DESC
    )
)"""

INFERRED_SCHEMAS = f"""
WITH {_SPLIT_LINES_CTE},
header AS (
    SELECT DISTINCT table_name, generate_subscripts(fields, 1)::INT AS ordinal,
           unnest(fields) AS column_name
    FROM lines WHERE line_no = 1
), cells AS (
    SELECT header.*, if(line_no > 1, fields[ordinal], NULL) AS cell
    FROM header JOIN lines USING (table_name)
)
SELECT table_name, ordinal, column_name, count(cell) AS filled_count,
       CASE count(cell)
           WHEN 0 THEN 'string'
           WHEN count({_parse_integer_sql("cell", "INT")}) THEN 'int'
           WHEN count({_parse_integer_sql("cell")}) THEN 'bigint'
           WHEN count({_parse_number_sql("cell")}) THEN 'double'
           WHEN count({_parse_utc_timestamp_sql("cell")}) THEN 'timestamp'
           WHEN count_if(lower(cell) IN ('true', 'false')) THEN 'boolean'
           ELSE 'string'
       END AS inferred_type
FROM cells GROUP BY table_name, ordinal, column_name
"""

ADDRESSES_PER_COUNTRY = f"""
WITH {ADDRESSES},
last_lines AS (
    SELECT table_name, {_parse_integer_sql("fields[1]")} AS id, fields FROM lines WHERE line_no > 1
    QUALIFY row_number() OVER (
        PARTITION BY table_name, id ORDER BY file_name DESC, line_no DESC
    ) = 1
), cities AS (
    SELECT id AS city_id, {_parse_integer_sql("fields[3]")} AS country_id
    FROM last_lines WHERE table_name = 'city'
), countries AS (
    SELECT id AS country_id, fields[2] AS country FROM last_lines WHERE table_name = 'country'
)
SELECT country, count(*) AS address_count, count(DISTINCT city_id) AS city_count
FROM addresses LEFT JOIN cities USING (city_id) LEFT JOIN countries USING (country_id)
GROUP BY ALL
"""

SALES_BY_STORE = f"""
WITH {_SPLIT_LINES_CTE},
whole AS (
    SELECT *, {_parse_integer_sql("fields[1]")} AS id FROM lines
    QUALIFY len(fields) = max(len(fields)) FILTER (line_no = 1) OVER (PARTITION BY table_name)
), last_lines AS (
    SELECT table_name, id, fields FROM whole WHERE line_no > 1
    QUALIFY row_number() OVER (
        PARTITION BY table_name, id ORDER BY file_name DESC, line_no DESC
    ) = 1
), staff AS (
    SELECT id AS staff_id, {_parse_integer_sql("fields[6]")} AS store_id,
           concat(fields[2], ' ', fields[3]) AS full_name
    FROM last_lines WHERE table_name = 'staff'
), managers AS (
    SELECT id AS store_id, full_name AS manager_name
    FROM last_lines JOIN staff ON staff_id = {_parse_integer_sql("fields[2]")} WHERE table_name = 'store'
)
SELECT store_id, date_trunc('month', payment_date)::DATE AS month_start, manager_name,
       count(*) AS payments, sum(amount)::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM payment WHERE amount IS NOT NULL AND payment_date IS NOT NULL)
LEFT JOIN staff USING (staff_id) LEFT JOIN managers USING (store_id)
GROUP BY ALL
"""
