-- Location rows per state, positioned by ascending count, then state.
SELECT geolocation_state, count(*) AS row_count,
       CAST(row_number() OVER (ORDER BY count(*), geolocation_state) AS INTEGER) AS position
FROM geolocation WHERE geolocation_state IS NOT NULL GROUP BY geolocation_state
