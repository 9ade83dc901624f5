-- Reference result of booking_duplicates, in DuckDB SQL over the tables as views of the same name.
WITH r AS (SELECT id, COUNT(*) AS n FROM bookings GROUP BY id HAVING COUNT(*) >= 2),
v AS (SELECT id, COUNT(*) AS versions FROM (SELECT DISTINCT * FROM bookings) GROUP BY id)
SELECT r.id, r.n AS rows, v.versions FROM r JOIN v ON r.id = v.id
