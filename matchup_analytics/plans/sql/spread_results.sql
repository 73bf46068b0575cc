-- Cover, push or underdog for every stored row with a usable line and scores.
WITH g AS (
  SELECT game_url, favored_team, CASE WHEN isnan(spread) THEN NULL ELSE spread END AS spread,
         CAST(CASE WHEN favored_team = home_team THEN home_score - away_score ELSE away_score - home_score END AS INTEGER) AS margin
  FROM game_log
  WHERE favored_team IS NOT NULL AND home_score IS NOT NULL AND away_score IS NOT NULL
    AND (favored_team = home_team OR favored_team = away_team)
)
SELECT game_url, favored_team, spread, margin,
       CASE WHEN margin > -spread THEN 'cover' WHEN margin = -spread THEN 'push' ELSE 'underdog' END AS result
FROM g WHERE spread IS NOT NULL
