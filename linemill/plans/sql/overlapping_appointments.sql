-- uses: visits
, slots AS (
    SELECT DISTINCT visitor, visitee, appt_ts AS start_ts, end_ts FROM booked
    WHERE end_ts > appt_ts AND f[1:3] != ['', '', '']
)
SELECT a.*, count(*) AS clashes
FROM slots a JOIN slots b USING (visitor)
WHERE a.visitee != b.visitee AND a.start_ts < b.end_ts AND b.start_ts < a.end_ts
GROUP BY ALL
