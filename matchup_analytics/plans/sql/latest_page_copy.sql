-- The fetch used for every box-score URL: latest good copy, ties to the larger fetch id.
WITH picked AS (
  SELECT * FROM (
    SELECT page_url, fetch_id, fetched_at, html,
           row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM game_pages WHERE http_status = 200 AND html IS NOT NULL
  ) WHERE rn = 1
),
counts AS (SELECT page_url, count(*) AS fetches FROM game_pages GROUP BY page_url)
SELECT p.page_url, p.fetch_id, p.fetched_at, c.fetches,
       regexp_matches(p.html, '<table[\s>/]', 'i') AS has_tables
FROM picked p JOIN counts c USING (page_url)
