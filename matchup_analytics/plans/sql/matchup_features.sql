-- Both teams' current form under the training feature names, per request with two known teams.
WITH copies AS (
  -- copies of a game in the order of all columns, nulls lowest
  SELECT *, dense_rank() OVER (PARTITION BY game_url ORDER BY
           season NULLS FIRST, week NULLS FIRST, date NULLS FIRST, home_team NULLS FIRST, away_team NULLS FIRST,
           game_url NULLS FIRST, home_score NULLS FIRST, away_score NULLS FIRST, roof NULLS FIRST,
           surface NULLS FIRST, CASE WHEN NOT isnan(spread) THEN spread END NULLS FIRST, favored_team NULLS FIRST,
           CASE WHEN NOT isnan(vegas_total) THEN vegas_total END NULLS FIRST, attendance NULLS FIRST,
           CASE WHEN NOT isnan(home_possession_pct) THEN home_possession_pct END NULLS FIRST,
           home_third_down_converted NULLS FIRST, home_third_down_attempts NULLS FIRST,
           home_fourth_down_converted NULLS FIRST, home_fourth_down_attempts NULLS FIRST, home_penalties NULLS FIRST,
           home_penalties_yds NULLS FIRST, home_turnovers NULLS FIRST, home_sacked NULLS FIRST,
           home_sacked_yds NULLS FIRST, home_total_yds NULLS FIRST, home_fumbles NULLS FIRST,
           home_fumbles_lost NULLS FIRST, home_rush_attempts NULLS FIRST, home_rush_yards NULLS FIRST,
           home_rush_tds NULLS FIRST, home_pass_completions NULLS FIRST, home_pass_attempts NULLS FIRST,
           home_pass_yards NULLS FIRST, home_pass_tds NULLS FIRST, home_pass_ints NULLS FIRST,
           CASE WHEN NOT isnan(away_possession_pct) THEN away_possession_pct END NULLS FIRST,
           away_third_down_converted NULLS FIRST, away_third_down_attempts NULLS FIRST,
           away_fourth_down_converted NULLS FIRST, away_fourth_down_attempts NULLS FIRST, away_penalties NULLS FIRST,
           away_penalties_yds NULLS FIRST, away_turnovers NULLS FIRST, away_sacked NULLS FIRST,
           away_sacked_yds NULLS FIRST, away_total_yds NULLS FIRST, away_fumbles NULLS FIRST,
           away_fumbles_lost NULLS FIRST, away_rush_attempts NULLS FIRST, away_rush_yards NULLS FIRST,
           away_rush_tds NULLS FIRST, away_pass_completions NULLS FIRST, away_pass_attempts NULLS FIRST,
           away_pass_yards NULLS FIRST, away_pass_tds NULLS FIRST, away_pass_ints NULLS FIRST,
           home_drives NULLS FIRST, home_total_plays NULLS FIRST, home_punts NULLS FIRST,
           home_field_goals NULLS FIRST, home_touchdowns NULLS FIRST, vis_drives NULLS FIRST,
           vis_total_plays NULLS FIRST, vis_punts NULLS FIRST, vis_field_goals NULLS FIRST,
           vis_touchdowns NULLS FIRST) AS copy
  FROM game_log
),
tg AS (
  SELECT game_url, copy, CAST(date AS DATE) AS date, home_team AS team, away_team AS opponent,
         home_score AS pf, away_score AS pa, CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS win,
         away_sacked AS sm, home_sacked AS sa,
         home_total_yds AS total_yds, home_rush_attempts AS rush_att, home_pass_attempts AS pass_att,
         home_rush_yards AS rush_yds, home_pass_yards AS pass_yds, home_pass_completions AS comp,
         home_third_down_converted + home_fourth_down_converted AS crit_conv,
         home_third_down_attempts + home_fourth_down_attempts AS crit_att,
         home_turnovers AS own_to, away_turnovers AS opp_to,
         home_pass_ints + home_fumbles_lost AS own_give, away_pass_ints + away_fumbles_lost AS opp_give,
         away_sacked - home_sacked AS game_sack_diff
  FROM copies
  UNION ALL
  SELECT game_url, copy, CAST(date AS DATE), away_team, home_team,
         away_score, home_score, CASE WHEN away_score > home_score THEN 1 ELSE 0 END,
         home_sacked, away_sacked,
         away_total_yds, away_rush_attempts, away_pass_attempts,
         away_rush_yards, away_pass_yards, away_pass_completions,
         away_third_down_converted + away_fourth_down_converted,
         away_third_down_attempts + away_fourth_down_attempts,
         away_turnovers, home_turnovers,
         away_pass_ints + away_fumbles_lost, home_pass_ints + home_fumbles_lost,
         away_sacked - home_sacked
  FROM copies
),
rec AS (SELECT team, avg(win) AS wp FROM tg GROUP BY team),
recent AS (
  SELECT * FROM (
    SELECT tg.*, row_number() OVER (PARTITION BY team ORDER BY date DESC, game_url DESC, copy DESC) AS pos FROM tg
  ) WHERE pos <= 10
),
form AS (
  SELECT r.team,
         avg(pf) AS points_for, avg(pa) AS points_against,
         avg(win) * avg(o.wp) AS interaction_term,
         avg(CASE WHEN rush_att + pass_att > 0 THEN total_yds / (rush_att + pass_att) ELSE 0 END) AS ypp
  FROM recent r LEFT JOIN rec o ON o.team = r.opponent
  GROUP BY r.team
)
SELECT m.request_id, h.ypp AS home_ypp, a.ypp AS away_ypp, a.ypp AS home_defense_ypp,
       h.points_for AS home_historical_points_for, a.interaction_term AS away_interaction_term
FROM matchups m
JOIN form h ON h.team = trim(m.home_team)
JOIN form a ON a.team = trim(m.away_team)
