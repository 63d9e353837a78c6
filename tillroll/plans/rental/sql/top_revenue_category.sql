/* The category name on which most was spent. A payment counts in full for every category
   link of its film. Amounts are summed as decimals, before each join. */
WITH per_rental AS (
    SELECT rental_id, sum(amount) AS amount FROM payment GROUP BY rental_id
), per_copy AS (
    SELECT inventory_id, sum(amount) AS amount
    FROM per_rental JOIN rental USING (rental_id)
    GROUP BY inventory_id
), per_film AS (
    SELECT film_id, sum(amount) AS amount
    FROM per_copy JOIN inventory USING (inventory_id)
    GROUP BY film_id
), links AS (
    SELECT film_id, category_id, count(*) AS repeats FROM film_category GROUP BY ALL
), per_category AS (
    SELECT category_id, sum(amount * repeats) AS amount
    FROM per_film JOIN links USING (film_id)
    GROUP BY category_id
)
SELECT name AS top_category, CAST(sum(amount) AS DOUBLE) AS paid
FROM per_category JOIN category USING (category_id)
GROUP BY name
ORDER BY sum(amount) DESC NULLS LAST, name NULLS LAST
LIMIT 1;
