"""Naive DuckDB reference queries that tests use to verify the sales reports."""

# Common table expressions that derive pages, runs and array elements from the API responses.
PAGING = r"""
fetches AS (
    SELECT DISTINCT fetch_id, feed_id, request_date, page, fetched_at,
           if(json_valid(body), body, NULL)::JSON AS document,
           json_array_length(document)::BIGINT AS record_count,
           CASE WHEN json_type(document) = 'ARRAY' THEN if(record_count > 0, 'records', 'empty')
                WHEN json_type(document) = 'OBJECT'
                THEN if(json_exists(document, '$.message'), 'end', 'error')
                ELSE 'unreadable' END AS kind,
           kind IN ('records', 'empty') AS is_array
    FROM api_replies
), latest AS (
    FROM fetches QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY feed_id, request_date, page)
), accepted AS (
    FROM latest WHERE is_array
    QUALIFY page = row_number() OVER (PARTITION BY feed_id, request_date ORDER BY page)
), runs AS (
    SELECT totals.*, coalesce(kind, 'missing') AS stop_kind
    FROM (
        SELECT feed_id, request_date, count(accepted.page)::INT + 1 AS stop_page,
               coalesce(sum(record_count), 0)::BIGINT AS accepted_records
        FROM (SELECT DISTINCT feed_id, request_date FROM api_replies)
        LEFT JOIN accepted USING (feed_id, request_date)
        GROUP BY ALL
    ) totals
    LEFT JOIN (SELECT *, page AS stop_page FROM latest) USING (feed_id, request_date, stop_page)
), elements AS (
    SELECT *, coalesce(json_type(item) = 'OBJECT', false) AS is_object,
           if(json_type(item, '$.client') = 'VARCHAR', item ->> '$.client', NULL) AS client,
           if(json_type(item, '$.purchase_date') = 'VARCHAR', item ->> '$.purchase_date', NULL)
               AS purchase_date,
           if(json_type(item, '$.product') = 'VARCHAR', item ->> '$.product', NULL) AS product,
           if(json_type(item, '$.price') LIKE '%BIGINT', try_cast(item ->> '$.price' AS INT), NULL)
               AS price,
           client || purchase_date || product || price IS NOT NULL AS is_valid
    FROM (
        SELECT fetch_id, feed_id, request_date, page,
               unnest(generate_series(1, record_count))::INT AS record_no,
               unnest(json_extract(document, '$[*]')) AS item
        FROM fetches WHERE is_array
    )
), records AS (FROM elements SEMI JOIN accepted USING (fetch_id))
"""
FIELDS = "client, purchase_date, product, price"
_PURCHASE_DAY = (
    r"if(regexp_full_match(purchase_date, '\d{4}-\d\d-\d\d'), "
    "try_cast(purchase_date AS DATE), NULL)"
)

PAGE_RECORDS = f"""
WITH {PAGING} SELECT feed_id, request_date, page, record_no, {FIELDS} FROM records
"""

RECORD_KEY_UNION = f"""
WITH {PAGING},
keys AS (
    SELECT *, unnest(json_keys(item)) AS field_name,
           generate_subscripts(json_keys(item), 1) AS key_no
    FROM (SELECT *, count(*) OVER (PARTITION BY feed_id, request_date) AS objects
          FROM records WHERE is_object)
)
SELECT feed_id, request_date, field_name,
       row_number() OVER (
           PARTITION BY feed_id, request_date ORDER BY min([page, record_no, key_no])
       )::INT AS ordinal,
       count(*) AS present_count, objects - count(*) AS missing_count
FROM keys GROUP BY feed_id, request_date, field_name, objects
"""

DAILY_PRODUCT_REVENUE = f"""
WITH {PAGING}
SELECT request_date, product, count(*) AS purchases, sum(price)::BIGINT AS revenue,
       count(DISTINCT client) AS client_count
FROM records WHERE is_valid GROUP BY ALL
"""

NEW_CLIENTS = f"""
WITH {PAGING}
SELECT client, min(request_date) AS first_day, count(*) AS purchases, sum(price)::BIGINT AS spend
FROM records ANTI JOIN purchase_archive USING (client) WHERE is_valid GROUP BY ALL
"""

RAW_LOAD_MANIFEST = f"""
WITH {PAGING}
SELECT feed_id, request_date,
       if(stop_page = 1 OR stop_kind = 'unreadable', 'error', 'success') AS outcome,
       stop_page - 1 AS file_count,
       coalesce(string_agg('raw/' || request_date || '_' || page || '.json', ', '
                           ORDER BY page), '')
           AS files,
       if(outcome = 'error', 'page ' || stop_page || CASE stop_kind
           WHEN 'missing' THEN ' was never fetched'
           WHEN 'end' THEN ' is already the end marker'
           WHEN 'error' THEN ' is an error reply'
           ELSE ' is neither a JSON array nor a JSON object' END, NULL) AS error_text
FROM runs LEFT JOIN accepted USING (feed_id, request_date)
GROUP BY feed_id, request_date, stop_page, stop_kind
"""

PAGE_RUN_AUDIT = f"""
WITH {PAGING}
SELECT feed_id, request_date, stop_page, stop_kind AS stop_reason, accepted_records,
       count_if(is_array AND page > stop_page)::INT AS stranded_pages,
       sum(if(is_array AND page > stop_page, record_count, 0))::BIGINT AS stranded_records
FROM runs JOIN latest USING (feed_id, request_date) GROUP BY ALL
"""

REPLY_HEALTH = f"""
WITH {PAGING}
SELECT feed_id, fetched_at::DATE AS fetch_day, kind, count(*) AS fetches,
       count_if(attempt > 1)::BIGINT AS refetches
FROM (SELECT *, row_number() OVER (PARTITION BY feed_id, request_date, page ORDER BY fetch_id)
             AS attempt FROM fetches)
GROUP BY ALL
"""

MISSING_LOAD_DAYS = f"""
WITH {PAGING},
known AS (
    SELECT feed_id, request_date FROM purchase_archive
    UNION SELECT feed_id, request_date FROM api_replies
), uncovered AS (
    SELECT feed_id, unnest((
        SELECT generate_series(min(request_date), max(request_date), INTERVAL 1 DAY) FROM known
    ))::DATE AS request_date
    FROM (SELECT DISTINCT feed_id FROM known)
    EXCEPT SELECT feed_id, request_date FROM purchase_archive
    EXCEPT SELECT feed_id, request_date FROM latest WHERE page = 1 AND (is_array OR kind = 'end')
)
SELECT feed_id, min(request_date) AS first_day, max(request_date) AS last_day,
       count(*)::INT AS day_count
FROM (SELECT *, request_date - row_number() OVER (PARTITION BY feed_id ORDER BY request_date)::INT
             AS stretch FROM uncovered)
GROUP BY feed_id, stretch
"""

PAGE_REFETCH_CHANGES = f"""
WITH {PAGING},
ends AS (
    SELECT feed_id, request_date, page, min(fetch_id) AS first_fetch_id,
           max(fetch_id) AS last_fetch_id
    FROM fetches WHERE is_array GROUP BY ALL
),
earliest AS (SELECT ends.*, {FIELDS} FROM ends JOIN elements ON fetch_id = first_fetch_id),
newest AS (SELECT ends.*, {FIELDS} FROM ends JOIN elements ON fetch_id = last_fetch_id)
SELECT feed_id, request_date, page, first_fetch_id, last_fetch_id,
       count_if(is_new)::INT AS added, count_if(NOT is_new)::INT AS removed
FROM (
    SELECT *, true AS is_new FROM (FROM newest EXCEPT ALL FROM earliest)
    UNION ALL SELECT *, false FROM (FROM earliest EXCEPT ALL FROM newest)
)
GROUP BY ALL
"""

PAGE_OVERLAP_REPEATS = f"""
WITH {PAGING}
SELECT feed_id, request_date, {FIELDS}, count(*) AS copies, min(page) AS first_page,
       max(page) AS last_page
FROM records WHERE is_valid GROUP BY ALL HAVING count(DISTINCT page) > 1
"""

RELOAD_DIFFERENCE = f"""
WITH {PAGING},
fresh AS (SELECT feed_id, request_date, {FIELDS} FROM records),
kept AS (SELECT feed_id, request_date, {FIELDS} FROM purchase_archive)
SELECT feed_id, request_date, count(*) FILTER (fate = 'unchanged') AS unchanged,
       count(*) FILTER (fate = 'added') AS added, count(*) FILTER (fate = 'removed') AS removed
FROM runs LEFT JOIN (
    SELECT *, 'unchanged' AS fate FROM (FROM fresh INTERSECT ALL FROM kept)
    UNION ALL SELECT *, 'added' FROM (FROM fresh EXCEPT ALL FROM kept)
    UNION ALL SELECT *, 'removed' FROM (FROM kept EXCEPT ALL FROM fresh)
) USING (feed_id, request_date)
GROUP BY ALL
"""

LATE_PURCHASE_LAG = f"""
SELECT feed_id, (request_date - {_PURCHASE_DAY})::INT AS lag_days, count(*) AS purchases,
       count(*) / sum(count(*)) OVER (PARTITION BY feed_id) AS "share"
FROM purchase_archive GROUP BY feed_id, lag_days
"""

TOP_CLIENTS_PER_FEED = """
SELECT feed_id,
       row_number() OVER (PARTITION BY feed_id ORDER BY sum(price) DESC, client)::INT AS place,
       client, sum(price)::BIGINT AS spend, count(*) AS purchases, max(request_date) AS last_day,
       sum(price) / nullif(sum(sum(price)) OVER (PARTITION BY feed_id), 0) AS "share"
FROM purchase_archive WHERE client IS NOT NULL AND price IS NOT NULL
GROUP BY feed_id, client QUALIFY place <= 10
"""

TOP_PRODUCTS_PER_MONTH = f"""
SELECT feed_id, month_start,
       row_number() OVER (
           PARTITION BY feed_id, month_start ORDER BY sum(price) DESC, product
       )::INT AS place,
       product, sum(price)::BIGINT AS revenue, count(*) AS purchases
FROM (SELECT *, date_trunc('month', {_PURCHASE_DAY})::DATE AS month_start FROM purchase_archive)
WHERE product IS NOT NULL AND price IS NOT NULL AND month_start IS NOT NULL
GROUP BY feed_id, month_start, product QUALIFY place <= 3
"""

FEED_REVENUE_TREND = """
WITH calendar AS (
    SELECT feed_id,
           unnest(generate_series(min(request_date), max(request_date), INTERVAL 1 DAY))::DATE
               AS request_date
    FROM purchase_archive GROUP BY feed_id
), daily AS (
    SELECT feed_id, request_date, coalesce(sum(price), 0)::BIGINT AS revenue
    FROM calendar LEFT JOIN purchase_archive USING (feed_id, request_date) GROUP BY ALL
)
SELECT *, avg(revenue) OVER (by_day ROWS 6 PRECEDING) AS mean_7d,
       (sum(revenue) OVER by_day)::BIGINT AS running_revenue,
       revenue - lag(revenue, 7) OVER by_day AS week_change
FROM daily WINDOW by_day AS (PARTITION BY feed_id ORDER BY request_date)
"""

CLIENT_COHORT_RETENTION = """
WITH weeks AS (
    SELECT client, date_trunc('week', request_date)::DATE AS monday,
           min(monday) OVER (PARTITION BY client) AS cohort_week
    FROM purchase_archive WHERE client IS NOT NULL
), cohorts AS (SELECT cohort_week, count(DISTINCT client) AS size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since,
       count(DISTINCT client) AS active_clients, active_clients / size AS retention
FROM weeks JOIN cohorts USING (cohort_week) GROUP BY cohort_week, weeks_since, size
"""

PRICE_OUTLIERS = """
SELECT feed_id, request_date, client, product, price, median_price
FROM (SELECT *, median(price::DOUBLE) OVER (PARTITION BY product) AS median_price
      FROM purchase_archive WHERE product IS NOT NULL AND price IS NOT NULL)
QUALIFY abs(price - median_price)
    > 10 * median(abs(price - median_price)) OVER (PARTITION BY product)
"""
