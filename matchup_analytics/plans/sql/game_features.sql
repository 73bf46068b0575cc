-- The feature table with the cascade of history drops (n = 10): win share over all rows, then
-- scoring, strength of schedule (records over the surviving rows) and sacks, each computed on the
-- rows that survived the stage before and dropping games where either team lacks values.
WITH g AS (
  SELECT row_number() OVER () AS rid, * REPLACE (CAST(date AS DATE) AS date) FROM game_log
),
tg AS (
  SELECT rid, game_url, date, home_team AS team, away_team AS opponent, 'home' AS side,
         home_score AS pf, away_score AS pa, CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS win,
         away_sacked AS sm, home_sacked AS sa
  FROM g
  UNION ALL
  SELECT rid, game_url, date, away_team, home_team, 'away',
         away_score, home_score, CASE WHEN away_score > home_score THEN 1 ELSE 0 END,
         home_sacked, away_sacked
  FROM g
),
tg1 AS (SELECT * FROM tg WHERE rid IN (SELECT rid FROM g)),
hist1 AS (
  SELECT t.rid, t.side, h.opponent, h.win, h.pf, h.pa, h.sm, h.sa,
         row_number() OVER (PARTITION BY t.rid, t.side ORDER BY h.date DESC, h.game_url DESC, h.rid DESC) AS k
  FROM tg1 t JOIN tg1 h ON h.team = t.team AND h.date < t.date
),
v1 AS (SELECT rid, side, avg(win) AS win_pct FROM hist1 WHERE k <= 10 GROUP BY rid, side),
s1 AS (SELECT rid FROM v1 GROUP BY rid HAVING count(*) = 2),
tg2 AS (SELECT * FROM tg WHERE rid IN (SELECT rid FROM s1)),
hist2 AS (
  SELECT t.rid, t.side, h.opponent, h.win, h.pf, h.pa, h.sm, h.sa,
         row_number() OVER (PARTITION BY t.rid, t.side ORDER BY h.date DESC, h.game_url DESC, h.rid DESC) AS k
  FROM tg2 t JOIN tg2 h ON h.team = t.team AND h.date < t.date
),
v2 AS (
  SELECT rid, side,
         CASE WHEN count(pf) = count(*) AND count(pa) = count(*) THEN avg(pf) END AS pf,
         CASE WHEN count(pf) = count(*) AND count(pa) = count(*) THEN avg(pa) END AS pa
  FROM hist2 WHERE k <= 10 GROUP BY rid, side
),
s2 AS (SELECT rid FROM v2 WHERE pf IS NOT NULL GROUP BY rid HAVING count(*) = 2),
tg3 AS (SELECT * FROM tg WHERE rid IN (SELECT rid FROM s2)),
hist3 AS (
  SELECT t.rid, t.side, h.opponent, h.win, h.pf, h.pa, h.sm, h.sa,
         row_number() OVER (PARTITION BY t.rid, t.side ORDER BY h.date DESC, h.game_url DESC, h.rid DESC) AS k
  FROM tg3 t JOIN tg3 h ON h.team = t.team AND h.date < t.date
),
rec3 AS (SELECT team, avg(win) AS wp FROM tg3 GROUP BY team),
v3 AS (
  SELECT h.rid, h.side, avg(r.wp) AS sos
  FROM hist3 h JOIN rec3 r ON r.team = h.opponent
  WHERE h.k <= 10 GROUP BY h.rid, h.side
),
s3 AS (SELECT rid FROM v3 GROUP BY rid HAVING count(*) = 2),
tg4 AS (SELECT * FROM tg WHERE rid IN (SELECT rid FROM s3)),
hist4 AS (
  SELECT t.rid, t.side, h.opponent, h.win, h.pf, h.pa, h.sm, h.sa,
         row_number() OVER (PARTITION BY t.rid, t.side ORDER BY h.date DESC, h.game_url DESC, h.rid DESC) AS k
  FROM tg4 t JOIN tg4 h ON h.team = t.team AND h.date < t.date
),
v4 AS (
  SELECT rid, side,
         CASE WHEN count(sm) = count(*) AND count(sa) = count(*) THEN sum(sm)::BIGINT END AS made,
         CASE WHEN count(sm) = count(*) AND count(sa) = count(*) THEN sum(sa)::BIGINT END AS allowed
  FROM hist4 WHERE k <= 10 GROUP BY rid, side
),
s4 AS (SELECT rid FROM v4 WHERE made IS NOT NULL GROUP BY rid HAVING count(*) = 2),
sides AS (
  SELECT v1.rid, v1.side, v1.win_pct, v2.pf, v2.pa, v3.sos, v1.win_pct * v3.sos AS term,
         v4.made, v4.allowed, v4.made - v4.allowed AS sack_diff
  FROM v1 JOIN v2 USING (rid, side) JOIN v3 USING (rid, side) JOIN v4 USING (rid, side)
  WHERE v1.rid IN (SELECT rid FROM s4)
)
SELECT g.game_url, g.away_score - g.home_score AS point_differential,
       (g.home_rush_yards + g.home_pass_yards)::DOUBLE / CASE WHEN g.home_rush_attempts + g.home_pass_attempts = 0 THEN 1 ELSE g.home_rush_attempts + g.home_pass_attempts END AS home_ypp,
       (g.home_pass_completions)::DOUBLE / CASE WHEN g.home_pass_attempts = 0 THEN 1 ELSE g.home_pass_attempts END * 100 AS home_completion_pct,
       (g.home_third_down_converted + g.home_fourth_down_converted)::DOUBLE / CASE WHEN g.home_third_down_attempts + g.home_fourth_down_attempts = 0 THEN 1 ELSE g.home_third_down_attempts + g.home_fourth_down_attempts END * 100 AS home_critical_down_rate,
       CAST((g.away_pass_ints + g.away_fumbles_lost) - (g.home_pass_ints + g.home_fumbles_lost) AS INTEGER) AS home_turnover_differential,
       (g.away_rush_yards + g.away_pass_yards)::DOUBLE / CASE WHEN g.away_rush_attempts + g.away_pass_attempts = 0 THEN 1 ELSE g.away_rush_attempts + g.away_pass_attempts END AS home_defense_ypp,
       (g.away_rush_yards + g.away_pass_yards)::DOUBLE / CASE WHEN g.away_rush_attempts + g.away_pass_attempts = 0 THEN 1 ELSE g.away_rush_attempts + g.away_pass_attempts END AS away_ypp,
       (g.away_pass_completions)::DOUBLE / CASE WHEN g.away_pass_attempts = 0 THEN 1 ELSE g.away_pass_attempts END * 100 AS away_completion_pct,
       (g.away_third_down_converted + g.away_fourth_down_converted)::DOUBLE / CASE WHEN g.away_third_down_attempts + g.away_fourth_down_attempts = 0 THEN 1 ELSE g.away_third_down_attempts + g.away_fourth_down_attempts END * 100 AS away_critical_down_rate,
       CAST((g.home_pass_ints + g.home_fumbles_lost) - (g.away_pass_ints + g.away_fumbles_lost) AS INTEGER) AS away_turnover_differential,
       (g.home_rush_yards + g.home_pass_yards)::DOUBLE / CASE WHEN g.home_rush_attempts + g.home_pass_attempts = 0 THEN 1 ELSE g.home_rush_attempts + g.home_pass_attempts END AS away_defense_ypp,
       h.win_pct AS home_historical_win_pct, a.win_pct AS away_historical_win_pct,
       h.pf AS home_historical_points_for, h.pa AS home_historical_points_against,
       a.pf AS away_historical_points_for, a.pa AS away_historical_points_against,
       h.sos AS home_strength_of_schedule, a.sos AS away_strength_of_schedule,
       h.term AS home_interaction_term, a.term AS away_interaction_term,
       h.made AS home_sacks_per_game, h.allowed AS home_sacks_against_per_game, h.sack_diff AS home_sack_differential,
       a.made AS away_sacks_per_game, a.allowed AS away_sacks_against_per_game, a.sack_diff AS away_sack_differential
FROM g
JOIN sides h ON h.rid = g.rid AND h.side = 'home'
JOIN sides a ON a.rid = g.rid AND a.side = 'away'
