-- uses: numbered_adjacency
SELECT page, line_id, file_date, links, count(*) OVER (PARTITION BY page) AS crawls FROM adjacency
QUALIFY line_id = max(line_id) OVER (PARTITION BY page)
