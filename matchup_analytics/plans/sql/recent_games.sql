-- Each team's latest 10 rows (date, then game_url, descending) with their position.
WITH tg AS (
  SELECT home_team AS team, game_url, CAST(date AS DATE) AS date, season, home_score AS pf, away_score AS pa FROM game_log
  UNION ALL
  SELECT away_team, game_url, CAST(date AS DATE), season, away_score, home_score FROM game_log
),
ranked AS (
  SELECT team, game_url, date,
         row_number() OVER (PARTITION BY team ORDER BY date DESC, game_url DESC, season DESC NULLS LAST,
                                           pf DESC NULLS LAST, pa DESC NULLS LAST) AS pos
  FROM tg
)
SELECT team, CAST(pos AS INTEGER) AS pos, game_url, date FROM ranked WHERE pos <= 10
