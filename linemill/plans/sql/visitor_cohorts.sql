-- uses: visits
SELECT cohort, date_diff('month', cohort, day)::INT AS months_later,
    count(DISTINCT visitor) AS visitors,
    visitors / first(visitors) OVER (PARTITION BY cohort ORDER BY months_later) AS share
FROM (
    SELECT visitor, day, date_trunc('month', min(day) OVER (PARTITION BY visitor))::DATE AS cohort
    FROM booked
)
GROUP BY cohort, months_later
