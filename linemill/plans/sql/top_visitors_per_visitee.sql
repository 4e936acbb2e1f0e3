-- uses: visits
SELECT visitee, visitor, count(*) AS visits,
    (row_number() OVER (PARTITION BY visitee ORDER BY count(*) DESC, visitor DESC))::INT AS place,
    count(*) / sum(count(*)) OVER (PARTITION BY visitee) AS share
FROM visits
GROUP BY visitee, visitor
QUALIFY place <= 10
