-- Sums of sacks made and allowed over each team's last 10 earlier-dated games; a null voids the values.
WITH g AS (
  SELECT row_number() OVER () AS rid, game_url, CAST(date AS DATE) AS date, home_team, away_team,
         home_score, away_score, home_sacked, away_sacked
  FROM game_log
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
hist AS (
  -- every earlier-dated game of the same team, numbered from the latest
  SELECT t.rid, t.side, h.team, h.opponent, h.date AS h_date, h.win, h.pf, h.pa, h.sm, h.sa,
         row_number() OVER (PARTITION BY t.rid, t.side ORDER BY h.date DESC, h.game_url DESC, h.rid DESC) AS k
  FROM tg t JOIN tg h ON h.team = t.team AND h.date < t.date
),
v AS (
  SELECT rid, side,
         CASE WHEN count(sm) = count(*) AND count(sa) = count(*) THEN sum(sm)::BIGINT END AS made,
         CASE WHEN count(sm) = count(*) AND count(sa) = count(*) THEN sum(sa)::BIGINT END AS allowed
  FROM hist WHERE k <= 10 GROUP BY rid, side
)
SELECT g.game_url,
       hv.made AS home_sacks_per_game, hv.allowed AS home_sacks_against_per_game, hv.made - hv.allowed AS home_sack_differential,
       av.made AS away_sacks_per_game, av.allowed AS away_sacks_against_per_game, av.made - av.allowed AS away_sack_differential
FROM g
JOIN v hv ON hv.rid = g.rid AND hv.side = 'home'
JOIN v av ON av.rid = g.rid AND av.side = 'away'
WHERE hv.made IS NOT NULL AND av.made IS NOT NULL
