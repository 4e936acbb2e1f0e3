-- uses: visits
SELECT line, min(file_date) AS file_date, visitor, visitee, appt_ts, minutes_early
FROM booked GROUP BY ALL
