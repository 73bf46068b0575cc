-- Fetches per UTC day and status, distinct pages, and status-200 fetches without any table.
SELECT CAST(fetched_at AS DATE) AS day, http_status, count(*) AS fetches, count(DISTINCT page_url) AS pages,
       count(*) FILTER (WHERE http_status = 200 AND (html IS NULL OR NOT regexp_matches(html, '<table[\s>/]', 'i'))) AS no_tables
FROM game_pages
GROUP BY ALL
