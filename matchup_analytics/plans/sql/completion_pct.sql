-- Completions / attempts * 100, a zero denominator counting as 1.
SELECT game_url,
  home_pass_completions::DOUBLE / CASE WHEN home_pass_attempts = 0 THEN 1 ELSE home_pass_attempts END * 100 AS home_completion_pct,
  away_pass_completions::DOUBLE / CASE WHEN away_pass_attempts = 0 THEN 1 ELSE away_pass_attempts END * 100 AS away_completion_pct
FROM game_log
