-- 1 when the lower-cased surface is 'grass', else 0.
SELECT game_url, CASE WHEN lower(surface) = 'grass' THEN 1 ELSE 0 END AS is_grass
FROM game_log
