-- Favourite, spread and points total from the game-info table.
WITH chosen AS (
  -- latest good copy of every box-score page, ties to the larger fetch id
  SELECT page_url, html FROM (
    SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM game_pages WHERE http_status = 200 AND html IS NOT NULL
  ) WHERE rn = 1
),
tbls AS (
  SELECT page_url,
         unnest(regexp_extract_all(html, '(?s)<table[^>]*id="game_info"[^>]*>.*?</table>')) AS tbl,
         generate_subscripts(regexp_extract_all(html, '(?s)<table[^>]*id="game_info"[^>]*>.*?</table>'), 1) AS tpos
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
labelled AS (
  SELECT page_url, cells[1] AS label, cells[2] AS value, row_idx FROM valid
),
firsts AS (
  SELECT page_url, label, arg_min(value, row_idx) AS value FROM labelled WHERE label IS NOT NULL GROUP BY page_url, label
),
pages AS (SELECT DISTINCT page_url FROM valid),
lines AS (
  SELECT p.page_url, string_split(trim(v.value), ' ') AS tokens,
         regexp_split_to_array(trim(o.value), '\s+')[1] AS total_text
  FROM pages p
  LEFT JOIN firsts v ON v.page_url = p.page_url AND v.label = 'Vegas Line'
  LEFT JOIN firsts o ON o.page_url = p.page_url AND o.label = 'Over/Under'
)
SELECT page_url,
       CASE WHEN CASE WHEN regexp_full_match(tokens[-1], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(tokens[-1]) AS DOUBLE) END IS NOT NULL THEN array_to_string(tokens[1:len(tokens) - 1], ' ') END AS favored_team,
       CASE WHEN regexp_full_match(tokens[-1], '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(tokens[-1]) AS DOUBLE) END AS spread,
       CASE WHEN regexp_full_match(total_text, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') THEN TRY_CAST(trim(total_text) AS DOUBLE) END AS vegas_total
FROM lines
