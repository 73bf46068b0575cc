-- Validation status of every prediction request, checks in order.
WITH teams AS (
  SELECT home_team AS team FROM game_log UNION SELECT away_team FROM game_log
)
SELECT m.request_id,
  CASE
    WHEN m.home_team IS NULL OR trim(m.home_team) = '' OR m.away_team IS NULL OR trim(m.away_team) = '' THEN 'missing'
    WHEN trim(m.home_team) = trim(m.away_team) THEN 'same_team'
    WHEN trim(m.home_team) NOT IN (SELECT team FROM teams WHERE team IS NOT NULL)
      OR trim(m.away_team) NOT IN (SELECT team FROM teams WHERE team IS NOT NULL) THEN 'unknown'
    ELSE 'ok'
  END AS status
FROM matchups m
