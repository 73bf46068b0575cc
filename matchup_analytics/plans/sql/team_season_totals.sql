-- Season sums of own measures and of yards allowed per team, one row per game.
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
  SELECT season, home_team AS team, home_total_yds AS total_yds, home_rush_yards AS rush_yards,
         home_pass_yards AS pass_yards, home_turnovers AS turnovers, home_sacked AS sacked,
         away_total_yds AS yards_allowed
  FROM one
  UNION ALL
  SELECT season, away_team, away_total_yds, away_rush_yards, away_pass_yards, away_turnovers, away_sacked,
         home_total_yds
  FROM one
)
SELECT season, team, count(*) AS games, sum(total_yds)::BIGINT AS total_yds, sum(rush_yards)::BIGINT AS rush_yards,
       sum(pass_yards)::BIGINT AS pass_yards, sum(turnovers)::BIGINT AS turnovers, sum(sacked)::BIGINT AS sacked,
       sum(yards_allowed)::BIGINT AS yards_allowed
FROM tv GROUP BY season, team
