-- The three actor names that appear most in children's films.
-- The salt spreads a very large cast over several tasks.
WITH per_film AS (
    SELECT film_id, count(*) AS links
    FROM film_category JOIN category USING (category_id)
    WHERE name = 'Children'
    GROUP BY film_id
), known_films AS (
    SELECT film_id, links, explode(sequence(0, 3)) AS salt FROM per_film JOIN film USING (film_id)
), per_actor AS (
    SELECT actor_id, sum(links) AS appearances
    FROM (SELECT film_id, actor_id, pmod(hash(actor_id), 4) AS salt FROM film_actor)
    JOIN known_films USING (film_id, salt)
    GROUP BY actor_id
)
SELECT coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS actors,
       sum(appearances) AS cnt_category
FROM per_actor JOIN actor USING (actor_id)
GROUP BY actors
ORDER BY cnt_category DESC, actors
LIMIT 3;
