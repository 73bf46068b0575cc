-- Third and fourth down conversions pooled, 0-100, a zero denominator counting as 1.
SELECT game_url,
  (home_third_down_converted + home_fourth_down_converted)::DOUBLE
    / CASE WHEN home_third_down_attempts + home_fourth_down_attempts = 0 THEN 1
           ELSE home_third_down_attempts + home_fourth_down_attempts END * 100 AS home_critical_down_rate,
  (away_third_down_converted + away_fourth_down_converted)::DOUBLE
    / CASE WHEN away_third_down_attempts + away_fourth_down_attempts = 0 THEN 1
           ELSE away_third_down_attempts + away_fourth_down_attempts END * 100 AS away_critical_down_rate
FROM game_log
