-- uses: visits
, days AS (SELECT building, day, count(*) AS visits FROM booked GROUP BY ALL)
SELECT now.*,
    sum(earlier.visits) FILTER (now.day - earlier.day < 7) / 7 AS avg_7_days,
    coalesce(max(earlier.visits) FILTER (now.day - earlier.day = 7), 0) AS week_before,
    sum(earlier.visits)::BIGINT AS running_total
FROM days now JOIN days earlier ON earlier.building = now.building AND earlier.day <= now.day
GROUP BY ALL
