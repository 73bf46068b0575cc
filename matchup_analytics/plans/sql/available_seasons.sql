-- Seasons of 2010-2024 that hold stored rows, with their row counts.
SELECT season, count(*) AS games
FROM game_log
WHERE season BETWEEN 2010 AND 2024
GROUP BY season
