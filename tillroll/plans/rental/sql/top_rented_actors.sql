-- The ten actor names whose films were rented most.
-- Rentals are counted before each join; the salt spreads a very large cast over several tasks.
WITH per_copy AS (
    SELECT inventory_id, count(rental_id) AS rentals FROM rental GROUP BY inventory_id
), per_film AS (
    SELECT film_id, sum(rentals) AS rentals
    FROM per_copy JOIN inventory USING (inventory_id)
    GROUP BY film_id
), per_actor AS (
    SELECT actor_id, sum(rentals) AS rentals
    FROM (SELECT film_id, actor_id, pmod(hash(actor_id), 4) AS salt FROM film_actor)
    JOIN (SELECT *, explode(sequence(0, 3)) AS salt FROM per_film) USING (film_id, salt)
    GROUP BY actor_id
)
SELECT coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS actor_name,
       sum(rentals) AS rental_count
FROM per_actor JOIN actor USING (actor_id)
GROUP BY actor_name
ORDER BY rental_count DESC, actor_name
LIMIT 10;
