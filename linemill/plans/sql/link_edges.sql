-- uses: numbered_adjacency, graph
SELECT src, dst, count(*) AS weight, count(*) / out_links AS share
FROM edges JOIN pages ON page = src
GROUP BY src, dst, out_links
