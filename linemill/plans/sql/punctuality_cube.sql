-- uses: visits
SELECT building, isodow(appt_ts)::INT AS weekday, hour, count(*) AS visits,
    count(*) FILTER (minutes_early < 0) AS late, count(*) FILTER (minutes_early > 0) AS early,
    avg(abs(minutes_early)) AS avg_abs_min
FROM timed
GROUP BY CUBE (building, weekday, hour)
HAVING count(*) > 0
