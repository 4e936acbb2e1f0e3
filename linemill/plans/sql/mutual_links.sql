-- uses: numbered_adjacency, graph
, weights AS (SELECT src, dst, count(*) AS weight FROM edges GROUP BY ALL)
SELECT forth.src AS page_a, forth.dst AS page_b, forth.weight AS a_to_b, back.weight AS b_to_a
FROM weights forth JOIN weights back ON back.src = forth.dst AND back.dst = forth.src
WHERE forth.src < forth.dst
