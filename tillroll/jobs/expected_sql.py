"""Naive DuckDB reference queries that tests compare against the batch jobs' output."""

from tillroll.plans.dumps.expected_sql import ADDRESSES
from tillroll.plans.sales.expected_sql import FIELDS, PAGING

_ADDRESS_FIELDS = (
    "address_id, address, district, city_id, postal_code, delivery_fee, last_update"
)

# CTEs that select the pages kept by a fetch with up to three retries per page.
_FETCH_CTES = f"""{PAGING},
attempts AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, request_date, page ORDER BY fetch_id)
           AS attempt
    FROM fetches
), answers AS (
    FROM attempts WHERE attempt <= 4 AND kind <> 'unreadable'
    QUALIFY attempt = min(attempt) OVER (PARTITION BY feed_id, request_date, page)
), kept AS (
    FROM answers WHERE is_array
    QUALIFY page = row_number() OVER (PARTITION BY feed_id, request_date ORDER BY page)
)
"""

FETCHED_RUNS = f"""
WITH {_FETCH_CTES},
progress AS (
    SELECT feed_id, request_date, count(kept.page)::INT + 1 AS page,
           coalesce(sum(attempt), 0) AS spent, coalesce(sum(record_count), 0) AS kept_records
    FROM runs LEFT JOIN kept USING (feed_id, request_date) GROUP BY ALL
)
SELECT feed_id, request_date, if(attempt IS NULL, 'failed', 'done') AS outcome,
       (spent + coalesce(attempt, 4))::INT AS requests, page - 1 AS pages_kept,
       kept_records::BIGINT AS record_count
FROM progress LEFT JOIN answers USING (feed_id, request_date, page)
"""

STORED_RECORD_COUNTS = f"""
WITH {_FETCH_CTES}
SELECT fetched.feed_id, fetched.request_date, outcome, count(record_no) AS raw_records,
       if(outcome = 'done' AND bool_and(is_valid), count(record_no), 0) AS avro_records,
       if(outcome = 'done', count(*) FILTER (is_object), 0) AS csv_records
FROM ({FETCHED_RUNS}) fetched LEFT JOIN kept USING (feed_id, request_date)
LEFT JOIN elements USING (fetch_id)
GROUP BY fetched.feed_id, fetched.request_date, outcome
"""

RAW_PAGE_FILES = f"""
WITH {PAGING} SELECT feed_id, request_date, page, record_count::INT AS record_count FROM accepted
"""

CSV_FIELD_VALUES = f"""
WITH {PAGING},
objects AS (
    SELECT *, json_keys(item) AS names, json_extract_string(item, '$.*') AS texts
    FROM records JOIN runs USING (feed_id, request_date)
    WHERE is_object AND stop_kind <> 'unreadable'
), header AS (
    SELECT request_date, field_name, row_number() OVER (
        PARTITION BY request_date
        ORDER BY min([feed_id, page, record_no, list_position(names, field_name)])
    )::INT AS ordinal
    FROM (SELECT *, unnest(names) AS field_name FROM objects) GROUP BY request_date, field_name
)
SELECT request_date, field_name, nullif(texts[list_position(names, field_name)], '') AS field_value,
       ordinal, count(*) AS records
FROM objects JOIN header USING (request_date) GROUP BY ALL
"""

AVRO_PURCHASES = f"""
WITH {PAGING}
SELECT feed_id, request_date, {FIELDS}
FROM records JOIN runs USING (feed_id, request_date) WHERE stop_kind <> 'unreadable'
QUALIFY bool_and(is_valid) OVER (PARTITION BY feed_id, request_date)
"""

QUARANTINED_ELEMENTS = rf"""
WITH {PAGING}
SELECT feed_id, request_date, page, record_no,
       CASE WHEN NOT is_object THEN NULL WHEN client IS NULL THEN 'client'
            WHEN purchase_date IS NULL THEN 'purchase_date' WHEN product IS NULL THEN 'product'
            ELSE 'price' END AS field_name,
       CASE WHEN NOT is_object THEN 'not_object'
            WHEN NOT json_exists(item, '$.' || field_name) THEN 'missing'
            WHEN json_type(item, '$.' || field_name) = 'NULL' THEN 'null'
            WHEN field_name = 'price' AND regexp_full_match(json_extract(item, '$.price'), '-?\d+')
            THEN 'out_of_range'
            ELSE 'wrong_type' END AS reason,
       coalesce(item::VARCHAR, 'null') AS raw_record
FROM records WHERE NOT is_valid
"""

ADDRESS_LINES = f"""
WITH {ADDRESSES}
SELECT file_name, line_no, fault, {_ADDRESS_FIELDS} FROM address_lines WHERE fault IS NULL
UNION ALL BY NAME
SELECT file_name, line_no, fault FROM address_lines WHERE fault IS NOT NULL
"""

CURRENT_ADDRESSES = f"WITH {ADDRESSES} SELECT {_ADDRESS_FIELDS} FROM addresses"

ADDRESS_VERSIONS = f"""
WITH {ADDRESSES},
winners AS (
    SELECT *, (address, district, city_id, postal_code, delivery_fee) AS content
    FROM address_lines WHERE fault IS NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY address_id, last_update ORDER BY file_name DESC, line_no DESC
    )
), changes AS (
    FROM winners WINDOW in_time AS (PARTITION BY address_id ORDER BY last_update)
    QUALIFY content IS DISTINCT FROM lag(content) OVER in_time
)
SELECT address_id, last_update AS valid_from,
       lead(last_update) OVER (PARTITION BY address_id ORDER BY last_update) AS valid_to,
       address, district, city_id, postal_code, delivery_fee
FROM changes
"""

RENTAL_FACTS = """
WITH names AS (
    SELECT film_id, string_agg(DISTINCT name, ', ' ORDER BY name) AS categories
    FROM film_category JOIN category USING (category_id) GROUP BY ALL
)
SELECT rental_id, rental_date::DATE AS rental_day, rental.customer_id, store_id, film_id, title,
       categories, count(payment_id) AS payment_count, coalesce(sum(amount), 0)::DOUBLE AS paid
FROM rental LEFT JOIN inventory USING (inventory_id) LEFT JOIN film USING (film_id)
LEFT JOIN names USING (film_id) LEFT JOIN (SELECT DISTINCT * FROM payment) USING (rental_id)
GROUP BY ALL
"""

MONTHLY_CATEGORY_REVENUE = """
SELECT date_trunc('month', payment_date)::DATE AS month_start, category_id, name AS category_name,
       count(*) AS payments, sum(amount)::DOUBLE AS revenue
FROM (
    SELECT DISTINCT payment_id, payment_date, amount, category_id, name
    FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
    JOIN film_category USING (film_id) JOIN category USING (category_id)
    WHERE payment_date IS NOT NULL AND amount IS NOT NULL
)
GROUP BY ALL
"""
