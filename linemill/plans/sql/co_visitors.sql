-- uses: visits
, seats AS (
    SELECT DISTINCT visitor, booking, appt_ts FROM booked
    WHERE booking != '' AND f[1:3] != ['', '', '']
)
SELECT a.visitor AS visitor_a, b.visitor AS visitor_b, count(*) AS meetings,
    min(appt_ts) AS first_appt, max(appt_ts) AS last_appt
FROM seats a JOIN seats b USING (booking, appt_ts)
WHERE a.visitor < b.visitor
GROUP BY ALL
HAVING count(*) >= 2
