-- Non-null values per wide column.
SELECT column_name, non_null_count
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM wide) ON COLUMNS(*)
      INTO NAME column_name VALUE non_null_count)
