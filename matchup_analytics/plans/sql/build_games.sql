-- Scheduled games with a record from their chosen page, with the schedule fields.
WITH sched AS (
    WITH latest AS (
      -- latest copy of every season page, ties to the larger fetch id
      SELECT page_url, html FROM (
        SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM season_pages
      ) WHERE rn = 1
    ),
    body AS (
      -- body rows of the first table with id games
      SELECT page_url,
             regexp_extract(regexp_extract(html, '(?s)<table[^>]*id="games"[^>]*>(.*?)</table>', 1),
                            '(?s)<tbody[^>]*>(.*)</tbody>', 1) AS b
      FROM latest
    ),
    trs AS (
      SELECT page_url, unnest(regexp_extract_all(b, '(?s)<tr[^>]*>.*?</tr>')) AS tr FROM body
    ),
    numbered AS (
      -- rows of class thead are not rows of the table; the others are numbered in page order
      SELECT page_url, tr, row_number() OVER (PARTITION BY page_url ORDER BY pos) - 1 AS row_idx
      FROM (SELECT *, row_number() OVER () AS pos FROM trs)
      WHERE NOT regexp_matches(regexp_extract(tr, '<tr([^>]*)>', 1), 'class="[^"]*thead')
    ),
    cells AS (
      SELECT page_url, row_idx, regexp_extract_all(tr, '(?s)<t[hd][^>]*>(.*?)</t[hd]>', 1) AS c FROM numbered
    ),
    fixtures AS (
      SELECT page_url, CAST(row_idx AS INTEGER) AS row_idx,
             CAST(regexp_extract(page_url, '/([0-9]{4})/games\.htm', 1) AS INTEGER) AS season,
             trim(replace(replace(replace(replace(replace(regexp_replace(c[1], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')) AS week_label,
             trim(replace(replace(replace(replace(replace(regexp_replace(c[3], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')) AS date_text,
             trim(replace(replace(replace(replace(replace(regexp_replace(c[4], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')) AS time,
             coalesce(nullif(trim(replace(replace(replace(replace(replace(regexp_extract(c[5], '(?s)<a[^>]*>(.*?)</a>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')), ''), trim(replace(replace(replace(replace(replace(regexp_replace(c[5], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'))) AS winner,
             trim(replace(replace(replace(replace(replace(regexp_replace(c[6], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')) AS marker,
             coalesce(nullif(trim(replace(replace(replace(replace(replace(regexp_extract(c[7], '(?s)<a[^>]*>(.*?)</a>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&')), ''), trim(replace(replace(replace(replace(replace(regexp_replace(c[7], '<[^>]*>', '', 'g'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'))) AS loser
      FROM cells
      WHERE len(c) >= 10
    ),
    schedule_rows AS (
      SELECT page_url, row_idx, season, week_label, date_text, time,
             CASE WHEN marker LIKE '%@%' THEN winner ELSE loser END AS away_team,
             CASE WHEN marker LIKE '%@%' THEN loser ELSE winner END AS home_team
      FROM fixtures
      WHERE NOT (week_label LIKE '%Week%' OR week_label LIKE '%week%')
    ),
    keyed AS (
      SELECT s.*, regexp_split_to_array(trim(home_team), '\s+') AS words,
             CASE WHEN date_text NOT LIKE '%Playoffs%' AND regexp_full_match(date_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(date_text, '%Y-%m-%d') AS DATE) END AS date
      FROM schedule_rows s
    ),
    with_urls AS (
      SELECT k.*,
             CASE WHEN k.date IS NOT NULL AND coalesce(c2.code, c1.code) IS NOT NULL
                  THEN 'https://www.gridstats.test/boxscores/' || strftime(k.date, '%Y%m%d') || '0'
                       || coalesce(c2.code, c1.code) || '.htm' END AS game_url
      FROM keyed k
      LEFT JOIN team_codes c2 ON len(k.words) >= 2 AND c2.nickname = k.words[-2] || ' ' || k.words[-1]
      LEFT JOIN team_codes c1 ON c1.nickname = k.words[-1]
    ),
    combined AS (
      SELECT game_url, season, week_label,
             CASE WHEN regexp_full_match(week_label, '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(week_label) AS INTEGER) END AS week,
             date, time, home_team, away_team
      FROM with_urls
      WHERE week_label IS NOT NULL AND week_label <> '' AND game_url IS NOT NULL
    ),
    one AS (
      -- one row per game key; differing rows keep the greatest by the remaining fields
      SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY game_url ORDER BY season DESC NULLS LAST, week_label DESC NULLS LAST,
               week DESC NULLS LAST, date DESC NULLS LAST, time DESC NULLS LAST, home_team DESC NULLS LAST,
               away_team DESC NULLS LAST) AS rn
        FROM combined
      ) WHERE rn = 1
    )
    SELECT season, week_label, week, date, time, away_team, home_team, game_url FROM one
),
fs AS (
    WITH chosen AS (
      -- latest good copy of every box-score page, ties to the larger fetch id
      SELECT page_url, html FROM (
        SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY fetched_at DESC, fetch_id DESC) AS rn
        FROM game_pages WHERE http_status = 200 AND html IS NOT NULL
      ) WHERE rn = 1
    ),
    tbls AS (
      SELECT page_url,
             unnest(regexp_extract_all(html, '(?s)<table[^>]*id="scoring"[^>]*>.*?</table>')) AS tbl,
             generate_subscripts(regexp_extract_all(html, '(?s)<table[^>]*id="scoring"[^>]*>.*?</table>'), 1) AS tpos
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
    last_row AS (
      SELECT r.*, h.headers FROM (
        SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY row_idx DESC) AS rn FROM valid
      ) r JOIN heads h USING (page_url, tpos) WHERE rn = 1
    )
    SELECT page_url, CASE WHEN regexp_full_match(cells[list_position(headers, 'home_team_score')], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(cells[list_position(headers, 'home_team_score')]) AS INTEGER) END AS home_score, CASE WHEN regexp_full_match(cells[list_position(headers, 'vis_team_score')], '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(cells[list_position(headers, 'vis_team_score')]) AS INTEGER) END AS away_score FROM last_row
),
gi AS (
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
    pages AS (SELECT DISTINCT page_url FROM valid)
    SELECT p.page_url,
           nullif(lower(trim(r.value)), '') AS roof,
           nullif(lower(trim(s.value)), '') AS surface,
           CASE WHEN regexp_full_match(replace(a.value, ',', ''), '\s*[+-]?[0-9]+\s*') THEN TRY_CAST(trim(replace(a.value, ',', '')) AS INTEGER) END AS attendance
    FROM pages p
    LEFT JOIN firsts r ON r.page_url = p.page_url AND r.label = 'Roof'
    LEFT JOIN firsts s ON s.page_url = p.page_url AND s.label = 'Surface'
    LEFT JOIN firsts a ON a.page_url = p.page_url AND a.label = 'Attendance'
),
bl AS (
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
),
ps AS (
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
),
sv AS (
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
    SELECT page_url, side, measure, value FROM stat_values
),
ds AS (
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
),
svw AS (
  SELECT page_url,
         max(value) FILTER (WHERE side = 'home' AND measure = 'total_yds') AS home_total_yds,
         max(value) FILTER (WHERE side = 'away' AND measure = 'total_yds') AS away_total_yds,
         max(value) FILTER (WHERE side = 'home' AND measure = 'rush_yards') AS home_rush_yards,
         max(value) FILTER (WHERE side = 'away' AND measure = 'rush_yards') AS away_rush_yards,
         max(value) FILTER (WHERE side = 'home' AND measure = 'pass_attempts') AS home_pass_attempts,
         max(value) FILTER (WHERE side = 'away' AND measure = 'pass_attempts') AS away_pass_attempts
  FROM sv GROUP BY page_url
),
records AS (
  -- one record per page with a valid table; parts whose table is absent stay null (drive counts 0)
  SELECT ds.page_url, fs.home_score, fs.away_score, gi.roof, gi.surface, bl.spread, bl.favored_team, bl.vegas_total,
         gi.attendance, ps.home_possession_pct, ps.away_possession_pct,
         svw.home_total_yds, svw.away_total_yds, svw.home_rush_yards, svw.away_rush_yards,
         svw.home_pass_attempts, svw.away_pass_attempts, ds.home_drives, ds.vis_drives
  FROM ds
  LEFT JOIN fs USING (page_url) LEFT JOIN gi USING (page_url) LEFT JOIN bl USING (page_url)
  LEFT JOIN ps USING (page_url) LEFT JOIN svw USING (page_url)
),
built AS (
  SELECT s.game_url, s.season, s.week, s.date, s.home_team, s.away_team, r.* EXCLUDE (page_url)
  FROM sched s JOIN records r ON r.page_url = s.game_url
)
SELECT game_url, season, week, date, home_team, away_team, home_score, away_score, roof, surface, spread,
       favored_team, vegas_total, attendance, home_possession_pct, away_possession_pct, home_rush_yards,
       away_rush_yards, home_pass_attempts, away_pass_attempts, home_drives, vis_drives
FROM built
