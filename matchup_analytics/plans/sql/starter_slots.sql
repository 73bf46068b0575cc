-- Numbered position slots of each page's starters, home_ and vis_ prefixed.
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
heads AS (
  SELECT page_url, tpos, regexp_extract_all(regexp_extract(tbl, '(?s)<thead[^>]*>(.*?)</thead>', 1),
                                            '<t[hd][^>]*data-stat="([^"]*)"', 1) AS headers
  FROM named
),
starters AS (
  SELECT r.page_url, CASE r.table_id WHEN 'home_starters' THEN 'home' ELSE 'vis' END AS side, r.row_idx,
         upper(trim(r.cells[list_position(h.headers, 'pos')])) AS pos,
         trim(r.cells[list_position(h.headers, 'player')]) AS player
  FROM all_visible r
  JOIN valid_tables t USING (page_url, table_id, tpos)
  JOIN heads h USING (page_url, tpos)
  WHERE r.table_id IN ('home_starters', 'vis_starters')
),
grouped AS (
  -- offensive linemen share one counter
  SELECT *, CASE WHEN pos IN ('OL', 'T', 'OT', 'G', 'OG', 'C') THEN 'OL' ELSE pos END AS grp
  FROM starters WHERE pos IS NOT NULL AND player IS NOT NULL
),
labelled AS (
  SELECT page_url, side, row_idx, player,
         side || '_' || CASE WHEN grp = 'OL' THEN 'ol' || k WHEN k = 1 THEN lower(pos) ELSE lower(pos) || k END AS slot
  FROM (SELECT *, row_number() OVER (PARTITION BY page_url, side, grp ORDER BY row_idx) AS k FROM grouped)
),
slots AS (
  -- a slot seen twice keeps its last player
  SELECT page_url, slot, arg_max(player, row_idx) AS player FROM labelled GROUP BY page_url, slot
)
SELECT page_url, slot, player FROM slots
