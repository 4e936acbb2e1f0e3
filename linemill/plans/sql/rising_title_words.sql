-- uses: title_words
, counts AS (
    SELECT date_trunc('quarter', file_date)::DATE AS quarter, word, count(*) AS count,
        sum(count(*)) OVER (PARTITION BY quarter) AS total
    FROM words GROUP BY quarter, word
),
earlier AS (SELECT * REPLACE ((quarter + INTERVAL 3 MONTH)::DATE AS quarter) FROM counts),
compared AS (
    SELECT quarter, word, counts.count,
        coalesce(earlier.count, 0) * (counts.total / totals.total) AS expected
    FROM counts
    JOIN (SELECT DISTINCT quarter, total FROM earlier) totals USING (quarter)
    LEFT JOIN earlier USING (quarter, word)
)
SELECT *, (count - expected) / sqrt(expected + 1) AS surprise,
    (row_number() OVER (PARTITION BY quarter ORDER BY surprise DESC, word DESC))::INT AS place
FROM compared WHERE count > expected
QUALIFY place <= 10
