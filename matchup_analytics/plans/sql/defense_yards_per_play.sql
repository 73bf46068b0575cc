-- Yards per play allowed: the other side's offensive yards per play.
SELECT game_url,
  (away_rush_yards + away_pass_yards)::DOUBLE
    / CASE WHEN away_rush_attempts + away_pass_attempts = 0 THEN 1 ELSE away_rush_attempts + away_pass_attempts END AS home_defense_ypp,
  (home_rush_yards + home_pass_yards)::DOUBLE
    / CASE WHEN home_rush_attempts + home_pass_attempts = 0 THEN 1 ELSE home_rush_attempts + home_pass_attempts END AS away_defense_ypp
FROM game_log
