-- uses: visits
, runs AS (
    SELECT visitor, (day - lag(day) OVER days)::INT AS gap,
        day - (row_number() OVER days)::INT AS run
    FROM (SELECT DISTINCT visitor, day FROM booked)
    WINDOW days AS (PARTITION BY visitor ORDER BY day)
)
SELECT visitor, count(*) AS days, min(gap) AS min_gap, avg(gap) AS avg_gap, max(gap) AS max_gap,
    max(streak)::INT AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY visitor, run) AS streak FROM runs)
GROUP BY visitor
HAVING count(*) > 1
