-- uses: visits
hours AS (
    SELECT hour, count(*) AS visits,
        count(*) FILTER (minutes_early < 0) AS late,
        avg(minutes_early) FILTER (minutes_early < 0) AS avg_late_min,
        count(*) FILTER (minutes_early > 0) AS early,
        avg(minutes_early) FILTER (minutes_early > 0) AS avg_early_min,
        avg(abs(minutes_early)) AS avg_abs_min
    FROM timed GROUP BY hour
)
