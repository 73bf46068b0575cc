-- Training target: away score minus home score, one row per stored row.
SELECT game_url, away_score - home_score AS point_differential
FROM game_log
