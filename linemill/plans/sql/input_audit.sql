-- uses: numbered_adjacency, posts, visits
, rated AS (
    SELECT 'link_lines' AS source, line_id, file_date, line,
        if(line_id IN (SELECT line_id FROM adjacency), 'ok', 'malformed') AS finding
    FROM link_lines
    UNION ALL
    SELECT 'post_lines', line_id, file_date, line,
        if(line_id IN (SELECT line_id FROM posts), 'ok', 'malformed')
    FROM post_lines
    UNION ALL
    SELECT 'visit_lines', line_id, raw.file_date, raw.line, CASE
        WHEN len(string_split(raw.line, ',')) <= 20 THEN 'short'
        WHEN appt_ts IS NULL THEN 'no_appointment'
        WHEN f[7] = '' THEN 'no_arrival'
        WHEN arrival_ts IS NULL THEN 'bad_arrival'
        ELSE 'ok' END
    FROM visit_lines raw LEFT JOIN visits USING (line_id)
)
SELECT source, date_trunc('month', file_date)::DATE AS month,
    if(coalesce(line, '') = '', 'empty', finding) AS status, count(*) AS lines,
    count(line) FILTER (line_id > original) AS repeats, min(line_id) AS first_line_id
FROM (SELECT *, min(line_id) OVER (PARTITION BY source, line) AS original FROM rated)
GROUP BY ALL
