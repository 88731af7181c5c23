-- Every repeat of a wide row after its first copy: n equal rows give n - 1 rows.
, counted AS (SELECT *, count(*) AS _n FROM wide GROUP BY ALL)
SELECT counted.* EXCLUDE (_n) FROM counted, range(1, counted._n) AS r(_k)
