-- Drive counts per side for every page with a valid table: drives, plays and drives ending in
-- punt, field goal or touchdown; all five are 0 when the table is absent or a play count is not an integer.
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
drive_rows AS (
  SELECT r.page_url, CASE r.table_id WHEN 'home_drives' THEN 'home' ELSE 'vis' END AS side,
         r.cells[list_position(h.headers, 'play_count_tip')] AS plays,
         r.cells[list_position(h.headers, 'end_event')] AS ending
  FROM all_visible r
  JOIN valid_tables t USING (page_url, table_id, tpos)
  JOIN heads h USING (page_url, tpos)
  WHERE r.table_id IN ('home_drives', 'vis_drives')
),
per_side AS (
  SELECT page_url, side,
         bool_and(coalesce(regexp_full_match(plays, '\s*[+-]?[0-9]+\s*'), false)) AS ok,
         count(*) AS drives,
         sum(TRY_CAST(trim(plays) AS BIGINT)) AS total_plays,
         count(*) FILTER (WHERE ending = 'Punt') AS punts,
         count(*) FILTER (WHERE ending = 'Field Goal') AS field_goals,
         count(*) FILTER (WHERE ending = 'Touchdown') AS touchdowns
  FROM drive_rows GROUP BY page_url, side
)
SELECT p.page_url,
       CAST(CASE WHEN h.ok THEN h.drives ELSE 0 END AS INTEGER) AS home_drives,
       CAST(CASE WHEN h.ok THEN h.total_plays ELSE 0 END AS INTEGER) AS home_total_plays,
       CAST(CASE WHEN h.ok THEN h.punts ELSE 0 END AS INTEGER) AS home_punts,
       CAST(CASE WHEN h.ok THEN h.field_goals ELSE 0 END AS INTEGER) AS home_field_goals,
       CAST(CASE WHEN h.ok THEN h.touchdowns ELSE 0 END AS INTEGER) AS home_touchdowns,
       CAST(CASE WHEN v.ok THEN v.drives ELSE 0 END AS INTEGER) AS vis_drives,
       CAST(CASE WHEN v.ok THEN v.total_plays ELSE 0 END AS INTEGER) AS vis_total_plays,
       CAST(CASE WHEN v.ok THEN v.punts ELSE 0 END AS INTEGER) AS vis_punts,
       CAST(CASE WHEN v.ok THEN v.field_goals ELSE 0 END AS INTEGER) AS vis_field_goals,
       CAST(CASE WHEN v.ok THEN v.touchdowns ELSE 0 END AS INTEGER) AS vis_touchdowns
FROM built_pages p
LEFT JOIN per_side h ON h.page_url = p.page_url AND h.side = 'home'
LEFT JOIN per_side v ON v.page_url = p.page_url AND v.side = 'vis'
