-- uses: numbered_adjacency
, counted AS (
    SELECT unnest(arg_max(links, line_id)) AS target, true AS is_before FROM adjacency
    WHERE file_date < DATE '2023-07-01' GROUP BY page
    UNION ALL
    SELECT unnest(arg_max(links, line_id)), false FROM adjacency GROUP BY page
)
SELECT target AS page, count(*) FILTER (is_before) AS in_links_before,
    count(*) FILTER (NOT is_before) AS in_links_after, in_links_after - in_links_before AS gain
FROM counted GROUP BY target
