-- Each stored row seen from the home team and from the away team.
SELECT game_url, home_team AS team, away_team AS opponent, CAST(date AS DATE) AS date, TRUE AS is_home,
       home_score AS points_for, away_score AS points_against,
       CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS win,
       away_sacked AS sacks_made, home_sacked AS sacks_allowed
FROM game_log
UNION ALL
SELECT game_url, away_team, home_team, CAST(date AS DATE), FALSE,
       away_score, home_score,
       CASE WHEN away_score > home_score THEN 1 ELSE 0 END,
       home_sacked, away_sacked
FROM game_log
