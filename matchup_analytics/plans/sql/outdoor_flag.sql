-- 1 when the lower-cased roof is 'outdoors', else 0.
SELECT game_url, CASE WHEN lower(roof) = 'outdoors' THEN 1 ELSE 0 END AS is_outdoors
FROM game_log
