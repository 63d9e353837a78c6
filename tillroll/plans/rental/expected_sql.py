"""Naive DuckDB reference queries that give the expected results for the rental report tests."""

ACTOR_NAME = "concat(first_name, ' ', last_name)"
_CAST = """
known_cast AS (SELECT DISTINCT actor_id, film_id FROM film_actor SEMI JOIN actor USING (actor_id))
"""
_LINKS = f"""{_CAST},
links AS (
    SELECT DISTINCT a.actor_id, b.actor_id AS other_id
    FROM known_cast a JOIN known_cast b USING (film_id)
    WHERE a.actor_id <> b.actor_id
)"""

FILMS_PER_CATEGORY = """
SELECT name AS category_name, count(*) AS films_count
FROM film JOIN film_category USING (film_id) JOIN category USING (category_id)
GROUP BY ALL ORDER BY films_count DESC, category_name
"""

TOP_RENTED_ACTORS = f"""
SELECT {ACTOR_NAME} AS actor_name, count(*) AS rental_count
FROM rental JOIN inventory USING (inventory_id) JOIN film_actor USING (film_id)
JOIN actor USING (actor_id)
GROUP BY ALL ORDER BY rental_count DESC, actor_name LIMIT 10
"""

TOP_REVENUE_CATEGORY = """
SELECT name AS top_category, sum(amount)::DOUBLE AS paid
FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
JOIN film_category USING (film_id) JOIN category USING (category_id)
GROUP BY ALL ORDER BY paid DESC NULLS LAST, top_category NULLS LAST LIMIT 1
"""

FILMS_NOT_IN_INVENTORY = """
SELECT DISTINCT title FROM film
WHERE NOT EXISTS (FROM inventory WHERE inventory.film_id = film.film_id)
"""

FILMS_IN_INVENTORY = """
SELECT title FROM film WHERE EXISTS (FROM inventory WHERE inventory.film_id = film.film_id)
"""

TOP_CHILDREN_ACTORS = f"""
SELECT {ACTOR_NAME} AS actors, count(*) AS cnt_category
FROM film JOIN film_actor USING (film_id) JOIN film_category USING (film_id)
JOIN actor USING (actor_id) JOIN category USING (category_id)
WHERE name = 'Children'
GROUP BY ALL ORDER BY cnt_category DESC, actors LIMIT 3
"""

TOP_CHILDREN_ACTOR_NAMES = f"SELECT actors AS actor_name FROM ({TOP_CHILDREN_ACTORS})"

TOP_ACTORS_PER_CATEGORY = f"""
WITH counts AS (
    SELECT category_id, name AS category_name, actor_id, {ACTOR_NAME} AS actor_name,
           count(DISTINCT film_id) AS film_count
    FROM film JOIN film_actor USING (film_id) JOIN film_category USING (film_id)
    JOIN actor USING (actor_id) JOIN category USING (category_id)
    GROUP BY ALL
)
SELECT category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY film_count DESC, actor_id)::INT
           AS place,
       category_name, actor_id, actor_name, film_count
FROM counts QUALIFY place <= 3
"""

ACTOR_REVENUE_SHARE = f"""
WITH {_CAST},
sized AS (SELECT *, count(*) OVER (PARTITION BY film_id) AS cast_size FROM known_cast),
revenue AS (
    SELECT film_id, sum(amount)::DOUBLE AS revenue
    FROM (SELECT DISTINCT * FROM payment) JOIN rental USING (rental_id)
    JOIN inventory USING (inventory_id)
    GROUP BY ALL
)
SELECT actor_id, {ACTOR_NAME} AS actor_name, count(film_id) AS film_count,
       coalesce(sum(revenue / cast_size), 0) AS credited
FROM actor LEFT JOIN sized USING (actor_id) LEFT JOIN revenue USING (film_id)
GROUP BY ALL
"""

NAMESAKE_ACTORS = f"""
WITH own AS (
    SELECT actor_id, {ACTOR_NAME} AS actor_name, count(rental_id) AS own_rentals
    FROM actor LEFT JOIN film_actor USING (actor_id) LEFT JOIN inventory USING (film_id)
    LEFT JOIN rental USING (inventory_id)
    GROUP BY ALL
)
SELECT actor_id, actor_name, count(*) OVER same_name AS namesakes, own_rentals,
       (sum(own_rentals) OVER same_name)::BIGINT AS name_rentals
FROM own WINDOW same_name AS (PARTITION BY actor_name) QUALIFY namesakes > 1
"""

EXACT_ACTOR_AUDIENCE = """
SELECT actor_id, count(DISTINCT customer_id) AS audience
FROM rental JOIN inventory USING (inventory_id) JOIN film_actor USING (film_id)
JOIN actor USING (actor_id)
GROUP BY ALL HAVING audience > 0
"""

CO_STAR_PAIRS = f"""
WITH {_CAST},
per_film AS (
    SELECT film_id, count(*) AS rentals FROM rental JOIN inventory USING (inventory_id) GROUP BY ALL
)
SELECT a.actor_id AS actor_a, b.actor_id AS actor_b, count(*) AS shared_films,
       coalesce(sum(rentals), 0)::BIGINT AS shared_rentals
FROM known_cast a JOIN known_cast b USING (film_id) LEFT JOIN per_film USING (film_id)
WHERE a.actor_id < b.actor_id
GROUP BY ALL HAVING shared_films >= 2
"""

ACTOR_GROUPS = f"""
WITH RECURSIVE {_LINKS},
reach(group_id, actor_id) AS (
    SELECT actor_id, actor_id FROM actor
    WHERE actor_id NOT IN (SELECT actor_id FROM links WHERE other_id < actor_id)
    UNION
    SELECT group_id, other_id FROM reach JOIN links USING (actor_id) WHERE other_id > group_id
)
SELECT actor_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT actor_id, min(group_id) AS group_id FROM reach GROUP BY ALL)
"""

ACTOR_SEPARATION = f"""
WITH RECURSIVE {_LINKS},
levels(degrees, frontier, known) AS (
    (SELECT 0, [actor_id], [actor_id] FROM known_cast
     GROUP BY actor_id ORDER BY count(*) DESC, actor_id LIMIT 1)
    UNION ALL
    SELECT degrees + 1, following, known || following
    FROM (
        SELECT degrees, known, (
            SELECT list(DISTINCT other_id) FROM links
            WHERE list_contains(frontier, actor_id) AND NOT list_contains(known, other_id)
        ) AS following
        FROM levels
    )
    WHERE following IS NOT NULL
),
reached AS (SELECT unnest(frontier) AS actor_id, degrees FROM levels),
ways AS (
    SELECT own.actor_id, min(other_id) AS via_actor_id
    FROM reached own JOIN links USING (actor_id)
    JOIN reached closer ON closer.actor_id = other_id AND closer.degrees = own.degrees - 1
    GROUP BY ALL
)
SELECT actor_id, degrees, via_actor_id
FROM actor LEFT JOIN reached USING (actor_id) LEFT JOIN ways USING (actor_id)
"""

ACTOR_INFLUENCE = f"""
WITH RECURSIVE {_LINKS},
scores(iteration, actor_id, co_stars, score) AS (
    SELECT 0, actor_id, count(other_id), 1 / (SELECT count(*) FROM actor)
    FROM actor LEFT JOIN links USING (actor_id) GROUP BY actor_id
    UNION ALL
    SELECT iteration + 1, actor_id, co_stars,
           (0.15 + 0.85 * sum(if(co_stars = 0, score, 0)) OVER ()) / count(*) OVER ()
           + 0.85 * coalesce(received, 0)
    FROM scores LEFT JOIN (
        SELECT other_id AS actor_id, sum(score / co_stars) AS received
        FROM scores JOIN links USING (actor_id) GROUP BY other_id
    ) USING (actor_id)
    WHERE iteration < 20
)
SELECT actor_id, co_stars, score FROM scores WHERE iteration = 20
"""

FILM_PERFORMANCE = """
WITH paid AS (
    SELECT rental_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM payment) GROUP BY ALL
)
SELECT film_id, title, count(DISTINCT inventory_id) AS copies, count(rental_id) AS rentals,
       count(DISTINCT customer_id) AS renters, coalesce(sum(amount), 0)::DOUBLE AS revenue,
       rentals / nullif(copies, 0) AS rentals_per_copy
FROM film LEFT JOIN inventory USING (film_id) LEFT JOIN rental USING (inventory_id)
LEFT JOIN paid USING (rental_id)
GROUP BY film_id, title
"""

SIMILAR_FILMS = """
WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY film_id) AS size
    FROM (SELECT DISTINCT film_id, customer_id FROM rental JOIN inventory USING (inventory_id))
    WHERE film_id IS NOT NULL AND customer_id IS NOT NULL
), pairs AS (
    SELECT a.film_id, b.film_id AS other_film_id, a.size + b.size AS sizes,
           count(*) AS shared_renters
    FROM audience a JOIN audience b USING (customer_id)
    WHERE a.film_id <> b.film_id
    GROUP BY ALL HAVING shared_renters >= 3
)
SELECT film_id,
       row_number() OVER (
           PARTITION BY film_id ORDER BY shared_renters DESC, other_film_id
       )::INT AS place,
       other_film_id, shared_renters, shared_renters / (sizes - shared_renters) AS "overlap"
FROM pairs QUALIFY place <= 5
"""

FREQUENT_FILMS = """
SELECT film_id, count(*) AS rentals, (sum(count(*)) OVER ())::BIGINT AS total_rentals
FROM rental JOIN inventory USING (inventory_id)
WHERE film_id IS NOT NULL
GROUP BY film_id QUALIFY rentals >= 0.0015 * total_rentals
"""

REVENUE_BY_PLACE = """
SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END
           AS grain,
       country, city, count(*) AS payments, count(DISTINCT customer_id) AS payers,
       coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (SELECT DISTINCT * FROM payment WHERE amount IS NOT NULL) LEFT JOIN renter USING (customer_id)
GROUP BY ROLLUP (country, city)
"""

EXACT_CATEGORY_REVENUE = """
SELECT category_id, count(*) AS payments, sum(amount)::DOUBLE AS revenue,
       sum(amount * amount)::DOUBLE AS squares
FROM (
    SELECT DISTINCT category_id, payment_id, amount
    FROM payment JOIN rental USING (rental_id) JOIN inventory USING (inventory_id)
    JOIN film_category USING (film_id) JOIN category USING (category_id)
    WHERE amount IS NOT NULL
)
GROUP BY ALL
"""

IDLE_COPIES = """
SELECT inventory_id, store_id, film_id, title,
       max(rental_date) FILTER (rental_date < '2022-09-01') AS last_rented
FROM inventory LEFT JOIN film USING (film_id) LEFT JOIN rental USING (inventory_id)
GROUP BY ALL HAVING last_rented IS NULL OR last_rented < '2022-06-03'
"""

OVERDUE_RENTALS = """
SELECT rental_id, customer_id, email, title, rental_date + to_days(rental_duration) AS due_at,
       ceil(epoch(TIMESTAMP '2022-09-01' - due_at) / 86400)::INT AS days_overdue
FROM rental JOIN inventory USING (inventory_id) JOIN film USING (film_id)
LEFT JOIN renter USING (customer_id)
WHERE due_at < '2022-09-01' AND (return_date IS NULL OR return_date > '2022-09-01')
"""

COPIES_OUT_PER_DAY = """
WITH store_days AS (
    SELECT store_id, count(*) AS copies, unnest((
        SELECT generate_series(min(rental_date)::DATE, max(rental_date)::DATE, INTERVAL 1 DAY)
        FROM rental
    )) AS midnight
    FROM inventory WHERE store_id IS NOT NULL GROUP BY store_id
)
SELECT store_days.store_id, midnight::DATE AS report_day, copies,
       count(DISTINCT inventory_id) AS copies_out, copies_out / copies AS utilisation
FROM store_days LEFT JOIN (rental JOIN inventory USING (inventory_id))
    ON inventory.store_id = store_days.store_id AND rental_date <= midnight
    AND (return_date IS NULL OR return_date > midnight)
GROUP BY store_days.store_id, midnight, copies
"""

INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}.{key}' AS reference, count(*) AS row_count,
           count(*) - count(own.{key}) AS null_rows,
           count(own.{key}) - count(target.{key}) AS dangling_rows,
           count(DISTINCT own.{key}) - count(DISTINCT target.{key}) AS dangling_ids
    FROM {table} own LEFT JOIN {target} target ON own.{key} = target.{key}
    """
    for table, key, target in [
        ("film_actor", "film_id", "film"),
        ("film_actor", "actor_id", "actor"),
        ("film_category", "film_id", "film"),
        ("film_category", "category_id", "category"),
        ("inventory", "film_id", "film"),
        ("rental", "inventory_id", "inventory"),
        ("rental", "customer_id", "renter"),
        ("payment", "rental_id", "rental"),
        ("payment", "customer_id", "renter"),
    ]
)

PAYMENT_RECONCILIATION = """
WITH payments AS (SELECT DISTINCT * FROM payment)
SELECT 'unpaid' AS issue, rental_id, NULL::BIGINT AS payment_id, NULL::DOUBLE AS amount
FROM rental ANTI JOIN payments USING (rental_id)
UNION ALL
SELECT 'unmatched', rental_id, payment_id, amount FROM payments ANTI JOIN rental USING (rental_id)
UNION ALL
SELECT 'double', rental_id, payment_id, amount FROM payments own SEMI JOIN rental USING (rental_id)
WHERE amount > 0 AND EXISTS (
    FROM payments other
    WHERE other.rental_id = own.rental_id AND other.amount = own.amount
      AND other.payment_id < own.payment_id
      AND abs(epoch_us(other.payment_date) - epoch_us(own.payment_date)) <= 60_000_000
)
"""
