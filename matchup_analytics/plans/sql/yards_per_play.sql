-- (rush + pass yards) / (rush + pass attempts), a zero denominator counting as 1.
SELECT game_url,
  (home_rush_yards + home_pass_yards)::DOUBLE
    / CASE WHEN home_rush_attempts + home_pass_attempts = 0 THEN 1 ELSE home_rush_attempts + home_pass_attempts END AS home_ypp,
  (away_rush_yards + away_pass_yards)::DOUBLE
    / CASE WHEN away_rush_attempts + away_pass_attempts = 0 THEN 1 ELSE away_rush_attempts + away_pass_attempts END AS away_ypp
FROM game_log
