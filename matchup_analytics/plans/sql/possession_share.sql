-- Each side's share of possession time, rounded to two places on the exact binary value.
WITH chosen AS (
  -- latest good copy of every box-score page, ties to the larger fetch id
  SELECT page_url, html FROM (
    SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM game_pages WHERE http_status = 200 AND html IS NOT NULL
  ) WHERE rn = 1
),
tbls AS (
  SELECT page_url,
         unnest(regexp_extract_all(html, '(?s)<table[^>]*id="team_stats"[^>]*>.*?</table>')) AS tbl,
         generate_subscripts(regexp_extract_all(html, '(?s)<table[^>]*id="team_stats"[^>]*>.*?</table>'), 1) AS tpos
  FROM chosen
),
trs AS (
  SELECT page_url, tpos, unnest(regexp_extract_all(regexp_extract(tbl, '(?s)<tbody[^>]*>(.*)</tbody>', 1),
                                                   '(?s)<tr[^>]*>.*?</tr>')) AS tr
  FROM tbls
),
rows_raw AS (
  -- visible rows: not of class thead or hidden; a cell is its data-value, else its trimmed text
  SELECT page_url, tpos, row_number() OVER (PARTITION BY page_url, tpos ORDER BY rid) - 1 AS row_idx,
         list_transform(regexp_extract_all(tr, '(?s)<t[hd]([^>]*)>(.*?)</t[hd]>', 0),
           lambda c: coalesce(nullif(regexp_extract(c, 'data-value="([^"]*)"', 1), ''),
                              trim(replace(replace(replace(replace(replace(regexp_replace(regexp_extract(c, '(?s)<t[hd][^>]*>(.*?)</t[hd]>', 1), '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')))) AS cells
  FROM (SELECT *, row_number() OVER () AS rid FROM trs)
  WHERE NOT regexp_matches(regexp_extract(tr, '<tr([^>]*)>', 1), 'class="[^"]*(thead|hidden)')
),
visible AS (
  SELECT * FROM rows_raw WHERE len(list_filter(cells, lambda v: v <> '')) > 0
),
valid AS (
  -- the last non-empty table of that id, kept only if no row is longer than its first row
  SELECT v.* FROM visible v
  JOIN (SELECT page_url, max(tpos) AS tpos FROM visible GROUP BY page_url) last USING (page_url, tpos)
  WHERE v.page_url IN (
    SELECT page_url FROM visible v2 JOIN (SELECT page_url, max(tpos) AS tpos FROM visible GROUP BY page_url) l2 USING (page_url, tpos)
    GROUP BY page_url HAVING max(len(cells)) <= max(len(cells)) FILTER (WHERE row_idx = (SELECT 0)))
),
heads AS (
  SELECT page_url, tpos, regexp_extract_all(regexp_extract(tbl, '(?s)<thead[^>]*>(.*?)</thead>', 1),
                                            '<t[hd][^>]*data-stat="([^"]*)"', 1) AS headers
  FROM tbls
),
stat_rows AS (
  -- rows with a label and both values non-empty
  SELECT v.page_url, v.row_idx, v.cells[list_position(h.headers, 'stat')] AS label,
         v.cells[list_position(h.headers, 'vis_stat')] AS vis, v.cells[list_position(h.headers, 'home_stat')] AS home
  FROM valid v JOIN heads h USING (page_url, tpos)
),
usable AS (
  SELECT * FROM stat_rows WHERE coalesce(label, '') <> '' AND coalesce(vis, '') <> '' AND coalesce(home, '') <> ''
),
spec(label, pattern, part, measure) AS (
  VALUES
    ('Third Down Conv.', '\s*(-?[0-9]+)-(-?[0-9]+)\s*', 1, 'third_down_converted'),
    ('Third Down Conv.', '\s*(-?[0-9]+)-(-?[0-9]+)\s*', 2, 'third_down_attempts'),
    ('Fourth Down Conv.', '\s*(-?[0-9]+)-(-?[0-9]+)\s*', 1, 'fourth_down_converted'),
    ('Fourth Down Conv.', '\s*(-?[0-9]+)-(-?[0-9]+)\s*', 2, 'fourth_down_attempts'),
    ('Penalties-Yards', '\s*(-?[0-9]+)-(-?[0-9]+)\s*', 1, 'penalties'),
    ('Penalties-Yards', '\s*(-?[0-9]+)-(-?[0-9]+)\s*', 2, 'penalties_yds'),
    ('Turnovers', '\s*([+-]?[0-9]+)\s*', 1, 'turnovers'),
    ('Sacked-Yards', '\s*(-?[0-9]+)-(-?[0-9]+)\s*', 1, 'sacked'),
    ('Sacked-Yards', '\s*(-?[0-9]+)-(-?[0-9]+)\s*', 2, 'sacked_yds'),
    ('Total Yards', '\s*([+-]?[0-9]+)\s*', 1, 'total_yds'),
    ('Fumbles-Lost', '\s*(-?[0-9]+)-(-?[0-9]+)\s*', 1, 'fumbles'),
    ('Fumbles-Lost', '\s*(-?[0-9]+)-(-?[0-9]+)\s*', 2, 'fumbles_lost'),
    ('Rush-Yds-TDs', '\s*(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)(-.*)?', 1, 'rush_attempts'),
    ('Rush-Yds-TDs', '\s*(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)(-.*)?', 2, 'rush_yards'),
    ('Rush-Yds-TDs', '\s*(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)(-.*)?', 3, 'rush_tds'),
    ('Cmp-Att-Yd-TD-INT', '\s*(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)(-.*)?', 1, 'pass_completions'),
    ('Cmp-Att-Yd-TD-INT', '\s*(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)(-.*)?', 2, 'pass_attempts'),
    ('Cmp-Att-Yd-TD-INT', '\s*(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)(-.*)?', 3, 'pass_yards'),
    ('Cmp-Att-Yd-TD-INT', '\s*(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)(-.*)?', 4, 'pass_tds'),
    ('Cmp-Att-Yd-TD-INT', '\s*(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)-(-?[0-9]+)(-.*)?', 5, 'pass_ints')
),
sides AS (
  SELECT page_url, row_idx, label, 'away' AS side, vis AS v FROM usable
  UNION ALL
  SELECT page_url, row_idx, label, 'home', home FROM usable
),
patterns AS (SELECT DISTINCT label, pattern FROM spec),
last_valid AS (
  -- per label and side the last row whose value parses
  SELECT s.page_url, s.label, s.side, arg_max(s.v, s.row_idx) AS v
  FROM sides s JOIN patterns p ON p.label = s.label
  WHERE regexp_full_match(s.v, p.pattern)
  GROUP BY s.page_url, s.label, s.side
),
present AS (SELECT DISTINCT page_url, label FROM usable),
stat_values AS (
  SELECT pr.page_url, sd.side, sp.measure,
         TRY_CAST(CASE sp.part WHEN 1 THEN regexp_extract(lv.v, '^' || sp.pattern || '$', 1) WHEN 2 THEN regexp_extract(lv.v, '^' || sp.pattern || '$', 2) WHEN 3 THEN regexp_extract(lv.v, '^' || sp.pattern || '$', 3) WHEN 4 THEN regexp_extract(lv.v, '^' || sp.pattern || '$', 4) WHEN 5 THEN regexp_extract(lv.v, '^' || sp.pattern || '$', 5) END AS INTEGER) AS value
  FROM present pr
  JOIN spec sp ON sp.label = pr.label
  CROSS JOIN (VALUES ('home'), ('away')) sd(side)
  LEFT JOIN last_valid lv ON lv.page_url = pr.page_url AND lv.label = pr.label AND lv.side = sd.side
),
clock AS (
  SELECT page_url, row_idx,
         TRY_CAST(regexp_extract(home, '^\s*([0-9]+):([0-9]+)\s*$', 1) AS BIGINT) * 60
           + TRY_CAST(regexp_extract(home, '^\s*([0-9]+):([0-9]+)\s*$', 2) AS BIGINT) AS hs,
         TRY_CAST(regexp_extract(vis, '^\s*([0-9]+):([0-9]+)\s*$', 1) AS BIGINT) * 60
           + TRY_CAST(regexp_extract(vis, '^\s*([0-9]+):([0-9]+)\s*$', 2) AS BIGINT) AS vs
  FROM usable
  WHERE label = 'Time of Possession'
    AND regexp_full_match(home, '\s*[0-9]+:[0-9]+\s*') AND regexp_full_match(vis, '\s*[0-9]+:[0-9]+\s*')
),
possession AS (
  SELECT p.page_url,
         CAST(printf('%.2f', c.hs / (c.hs + c.vs)) AS DOUBLE) AS home_possession_pct,
         CAST(printf('%.2f', c.vs / (c.hs + c.vs)) AS DOUBLE) AS away_possession_pct
  FROM (SELECT DISTINCT page_url FROM valid) p
  LEFT JOIN (SELECT page_url, arg_max(hs, row_idx) AS hs, arg_max(vs, row_idx) AS vs
             FROM clock WHERE hs + vs > 0 GROUP BY page_url) c USING (page_url)
)
SELECT page_url, home_possession_pct, away_possession_pct FROM possession
