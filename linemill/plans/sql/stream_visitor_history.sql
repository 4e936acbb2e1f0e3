-- uses: visits
SELECT visitor, count(*) AS appointments, min(appt_ts) AS first_appt, max(appt_ts) AS last_appt,
    last(visitee ORDER BY appt_ts, visitee) AS last_visitee
FROM booked GROUP BY visitor
