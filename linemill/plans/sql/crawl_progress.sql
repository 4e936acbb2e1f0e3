-- uses: numbered_adjacency
, firsts AS (
    SELECT min(month) AS found, min(month) FILTER (named = page) AS fetched
    FROM (
        SELECT page, unnest([page] || links) AS named, date_trunc('month', file_date)::DATE AS month
        FROM adjacency
    )
    GROUP BY named
)
SELECT month, count(*) FILTER (found = month) AS discovered,
    count(*) FILTER (fetched = month) AS crawled,
    count(*) FILTER (fetched IS NULL OR fetched > month) AS backlog
FROM (SELECT DISTINCT unnest([found, fetched]) AS month FROM firsts) JOIN firsts ON found <= month
GROUP BY month
