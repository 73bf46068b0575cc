-- Historical win share times strength of schedule, both over every stored row.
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
rec AS (SELECT team, avg(win) AS wp FROM tg GROUP BY team),
v AS (
  SELECT h.rid, h.side, avg(h.win) * avg(r.wp) AS term
  FROM hist h JOIN rec r ON r.team = h.opponent
  WHERE h.k <= 10 GROUP BY h.rid, h.side
)
SELECT g.game_url, hv.term AS home_interaction_term, av.term AS away_interaction_term
FROM g
JOIN v hv ON hv.rid = g.rid AND hv.side = 'home'
JOIN v av ON av.rid = g.rid AND av.side = 'away'
