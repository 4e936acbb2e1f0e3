-- uses: visits
SELECT *, (row_number() OVER (ORDER BY count, pair))::INT AS position
FROM (
    SELECT visitor || '; ' || visitee AS pair, count(*) AS count FROM visits
    GROUP BY pair ORDER BY count DESC, pair DESC LIMIT 10
)
