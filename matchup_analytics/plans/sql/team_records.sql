-- Each team's games, wins and win share over every stored row (both sides).
WITH tg AS (
  SELECT home_team AS team, CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS win FROM game_log
  UNION ALL
  SELECT away_team, CASE WHEN away_score > home_score THEN 1 ELSE 0 END FROM game_log
)
SELECT team, count(*) AS games, sum(win)::BIGINT AS wins, avg(win) AS win_pct
FROM tg GROUP BY team
