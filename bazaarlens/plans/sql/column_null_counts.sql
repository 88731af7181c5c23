-- Nulls per column of the de-duplicated wide table.
, dedup AS (SELECT DISTINCT * FROM wide)
SELECT column_name, null_count
FROM (UNPIVOT (SELECT count_if(COLUMNS(*) IS NULL) FROM dedup) ON COLUMNS(*)
      INTO NAME column_name VALUE null_count)
