-- uses: title_words, numbered_adjacency, graph
, held AS (
    SELECT DISTINCT page, in_links, word FROM words JOIN pages USING (page)
    WHERE declared AND word != ''
),
hosts AS (
    SELECT word, page AS host, in_links AS host_in_links,
        count(*) OVER (PARTITION BY word) AS rivals
    FROM held WHERE in_links > 0
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY in_links DESC, page DESC) = 1
)
SELECT page, word, host, host_in_links
FROM pages LEFT JOIN (SELECT page, hosts.* FROM held JOIN hosts USING (word)) USING (page)
WHERE in_links = 0
QUALIFY row_number() OVER (PARTITION BY page ORDER BY rivals, word) = 1
