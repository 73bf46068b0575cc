-- Opponent's giveaways (interceptions + fumbles lost) minus own.
SELECT game_url,
  CAST((away_pass_ints + away_fumbles_lost) - (home_pass_ints + home_fumbles_lost) AS INTEGER) AS home_turnover_differential,
  CAST((home_pass_ints + home_fumbles_lost) - (away_pass_ints + away_fumbles_lost) AS INTEGER) AS away_turnover_differential
FROM game_log
