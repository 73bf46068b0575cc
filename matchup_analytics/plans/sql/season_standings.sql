-- Wins, losses and ties per season and team over one row per game with both scores.
WITH one AS (
  -- one row per game: exact copies once, else the greatest (home_score, away_score), nulls lowest;
  -- copies with equal scores are ordered by season, week and date
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY game_url
                                 ORDER BY home_score DESC NULLS LAST, away_score DESC NULLS LAST,
                                          season DESC NULLS LAST, week DESC NULLS LAST, date DESC NULLS LAST) AS rn
    FROM game_log
  ) WHERE rn = 1
),
tv AS (
  SELECT season, home_team AS team, home_score AS pf, away_score AS pa FROM one
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT season, away_team, away_score, home_score FROM one
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL
)
SELECT season, team, count(*) AS games,
       count(*) FILTER (WHERE pf > pa) AS wins,
       count(*) FILTER (WHERE pf < pa) AS losses,
       count(*) FILTER (WHERE pf = pa) AS ties,
       sum(pf)::BIGINT AS points_for, sum(pa)::BIGINT AS points_against,
       (count(*) FILTER (WHERE pf > pa) + 0.5 * count(*) FILTER (WHERE pf = pa)) / count(*) AS win_pct
FROM tv GROUP BY season, team
