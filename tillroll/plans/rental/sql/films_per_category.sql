-- The number of films under each category name, largest first.
WITH per_category AS (
    SELECT category_id, count(*) AS films
    FROM film_category JOIN film USING (film_id)
    GROUP BY category_id
)
SELECT name AS category_name, sum(films) AS films_count
FROM per_category JOIN category USING (category_id)
GROUP BY name
ORDER BY films_count DESC, category_name NULLS LAST;
