-- The title of every film with a copy; films that share a title give equal rows.
WITH stocked AS (SELECT DISTINCT film_id FROM inventory)
SELECT title FROM film LEFT SEMI JOIN stocked USING (film_id);
