edges AS (SELECT page AS src, unnest(links) AS dst, file_date FROM adjacency),
pages AS (
    SELECT
        page,
        page IN (SELECT page FROM adjacency) AS declared,
        (SELECT count(*) FROM edges WHERE dst = page) AS in_links,
        (SELECT count(*) FROM edges WHERE src = page) AS out_links
    FROM (SELECT page FROM adjacency UNION SELECT dst FROM edges)
)
