-- One row per distinct wide row, nulls equal.
SELECT DISTINCT * FROM wide
