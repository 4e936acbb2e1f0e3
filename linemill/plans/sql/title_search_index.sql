-- uses: title_words, numbered_adjacency, graph
SELECT word, count(*) AS pages,
    list(page ORDER BY coalesce(in_links, 0) DESC, page DESC)[1:10] AS top_pages
FROM (SELECT DISTINCT page, word FROM words WHERE page IS NOT NULL) LEFT JOIN pages USING (page)
GROUP BY word
