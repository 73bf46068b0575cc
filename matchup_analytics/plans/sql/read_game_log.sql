-- Stored game rows of seasons 2010-2024, NaN turned into NULL, date as DATE.
SELECT game_url, season, CAST(date AS DATE) AS date, home_team,
       CASE WHEN isnan(spread) THEN NULL ELSE spread END AS spread,
       CASE WHEN isnan(home_possession_pct) THEN NULL ELSE home_possession_pct END AS home_possession_pct
FROM game_log
WHERE season BETWEEN 2010 AND 2024
