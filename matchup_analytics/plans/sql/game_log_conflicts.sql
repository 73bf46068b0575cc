-- Games stored more than once, with the number of distinct versions of the row.
WITH versions AS (
  SELECT *, count(*) AS n FROM game_log GROUP BY ALL
)
SELECT game_url, sum(n)::BIGINT AS copies, count(*) AS distinct_versions, count(*) > 1 AS conflict
FROM versions GROUP BY game_url HAVING sum(n) > 1
