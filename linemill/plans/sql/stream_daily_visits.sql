-- uses: visits
SELECT feed, day, count(*) AS visits, count(arrival_ts) AS arrived FROM booked
WHERE file_date - day BETWEEN 0 AND 7
GROUP BY feed, day
