-- Every non-empty table of each chosen page copy: its id, header names and visible rows
-- (a later non-empty table with the same id replaces an earlier one).
WITH chosen AS (
  -- latest good copy of every box-score page, ties to the larger fetch id
  SELECT page_url, html FROM (
    SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM game_pages WHERE http_status = 200 AND html IS NOT NULL
  ) WHERE rn = 1
),
all_tbls AS (
  SELECT page_url,
         unnest(regexp_extract_all(html, '(?s)<table[^>]*>.*?</table>')) AS tbl,
         generate_subscripts(regexp_extract_all(html, '(?s)<table[^>]*>.*?</table>'), 1) AS tpos
  FROM chosen
),
named AS (
  -- a table's id, else Table_<position from 0>
  SELECT page_url, tpos, tbl,
         coalesce(nullif(regexp_extract(tbl, '^<table[^>]*\sid="([^"]*)"', 1), ''), 'Table_' || (tpos - 1)) AS table_id
  FROM all_tbls
),
all_trs AS (
  SELECT page_url, tpos, table_id,
         unnest(regexp_extract_all(regexp_extract(tbl, '(?s)<tbody[^>]*>(.*)</tbody>', 1), '(?s)<tr[^>]*>.*?</tr>')) AS tr
  FROM named
),
all_rows AS (
  SELECT page_url, tpos, table_id, row_number() OVER (PARTITION BY page_url, tpos ORDER BY rid) - 1 AS row_idx,
         list_transform(regexp_extract_all(tr, '(?s)<t[hd]([^>]*)>(.*?)</t[hd]>', 0), lambda c: coalesce(nullif(regexp_extract(c, 'data-value="([^"]*)"', 1), ''), trim(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(c, '(?s)<t[hd][^>]*>(.*?)</t[hd]>', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')))) AS cells
  FROM (SELECT *, row_number() OVER () AS rid FROM all_trs)
  WHERE NOT regexp_matches(regexp_extract(tr, '<tr([^>]*)>', 1), 'class="[^"]*(thead|hidden)')
),
all_visible AS (
  SELECT * FROM all_rows WHERE len(list_filter(cells, lambda v: v <> '')) > 0
),
last_tables AS (
  -- a later non-empty table with the same id replaces an earlier one
  SELECT page_url, table_id, max(tpos) AS tpos FROM all_visible GROUP BY page_url, table_id
),
valid_tables AS (
  SELECT v.page_url, v.table_id, v.tpos
  FROM all_visible v JOIN last_tables USING (page_url, table_id, tpos)
  GROUP BY v.page_url, v.table_id, v.tpos
  HAVING max(len(v.cells)) <= max(len(v.cells)) FILTER (WHERE v.row_idx = 0)
),
built_pages AS (SELECT DISTINCT page_url FROM valid_tables),
head_cells AS (
  -- every th, and every td with data-stat, under thead
  SELECT n.page_url, n.tpos, c.cell, c.k
  FROM named n,
       LATERAL (SELECT unnest(l) AS cell, generate_subscripts(l, 1) AS k
                FROM (SELECT regexp_extract_all(regexp_extract(n.tbl, '(?s)<thead[^>]*>(.*?)</thead>', 1),
                                                '(?s)<t[hd][^>]*>.*?</t[hd]>') AS l)) c
),
headers AS (
  SELECT page_url, tpos,
         list(coalesce(nullif(regexp_extract(cell, '^<t[hd][^>]*data-stat="([^"]*)"', 1), ''),
                       nullif(trim(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(cell, '(?s)^<t[hd][^>]*>(.*)</t[hd]>$', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')), ''),
                       'Column_' || (h - 1)) ORDER BY k) AS headers
  FROM (SELECT *, row_number() OVER (PARTITION BY page_url, tpos ORDER BY k) AS h
        FROM head_cells
        WHERE cell LIKE '<th%' OR regexp_matches(cell, '^<td[^>]*data-stat='))
  GROUP BY page_url, tpos
),
body AS (
  SELECT v.page_url, v.table_id, v.tpos, list(v.cells ORDER BY v.row_idx) AS rows
  FROM all_visible v JOIN last_tables USING (page_url, table_id, tpos)
  GROUP BY v.page_url, v.table_id, v.tpos
)
SELECT b.page_url, b.table_id, coalesce(h.headers, []) AS headers, b.rows
FROM body b LEFT JOIN headers h USING (page_url, tpos)
