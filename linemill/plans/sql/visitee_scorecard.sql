-- uses: visits
SELECT visitee, count(*) AS visits, count(DISTINCT visitor) AS visitors,
    count(DISTINCT day) AS days,
    count(*) FILTER (arrival_ts IS NULL) AS no_shows,
    count(*) FILTER (minutes_early BETWEEN -1439 AND -1) AS late,
    median(minutes_early) FILTER (minutes_early BETWEEN -1439 AND 1440) AS median_early
FROM booked GROUP BY visitee
