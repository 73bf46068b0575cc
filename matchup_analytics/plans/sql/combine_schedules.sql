-- All seasons' fixtures with a week label and a key, one row per key.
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
SELECT game_url, season, week_label, week, date, home_team, away_team FROM one
