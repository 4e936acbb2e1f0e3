-- uses: numbered_adjacency
, compared AS (
    SELECT *, lag(links) OVER (PARTITION BY page ORDER BY line_id) AS earlier FROM adjacency
    QUALIFY earlier IS NOT NULL
)
SELECT DISTINCT line_id, target, page, file_date,
    if(list_contains(links, target), 'added', 'removed') AS change
FROM (SELECT *, unnest(links || earlier) AS target FROM compared)
WHERE list_contains(links, target) != list_contains(earlier, target)
