-- The season table after writing every season and then replacing 2012-2014 with the same seasons' rows.
SELECT season, count(*) AS rows FROM game_log WHERE season BETWEEN 2010 AND 2024 GROUP BY season
