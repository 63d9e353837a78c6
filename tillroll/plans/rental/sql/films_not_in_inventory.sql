-- The distinct titles of films without a copy.
WITH stocked AS (SELECT DISTINCT film_id FROM inventory)
SELECT DISTINCT title FROM film LEFT ANTI JOIN stocked USING (film_id);
