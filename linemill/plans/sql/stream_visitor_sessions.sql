-- uses: visits
, paused AS (
    SELECT visitor, appt_ts, date_diff('minute', lag(appt_ts) OVER timeline, appt_ts) AS gap
    FROM booked
    WINDOW timeline AS (PARTITION BY visitor ORDER BY appt_ts)
)
SELECT visitor, min(appt_ts) AS first_appt, max(appt_ts) AS last_appt, count(*) AS visits
FROM (
    SELECT *, count(*) FILTER (gap > 10080) OVER (PARTITION BY visitor ORDER BY appt_ts) AS spell
    FROM paused
)
GROUP BY visitor, spell
