-- uses: visits
SELECT f[6] AS access_type, if(days = 0, 0, 2 ** floor(log2(days + 0.5)))::BIGINT AS lead_days,
    count(*) AS visits, count(cancelled_ts) AS cancelled,
    count(arrival_ts) FILTER (cancelled_ts IS NULL) AS arrived,
    visits - cancelled - arrived AS no_shows, no_shows / count(*) AS no_show_share
FROM (
    SELECT *, if(booked_ts <= appt_ts, date_diff('minute', booked_ts, appt_ts) // 1440, NULL) AS days
    FROM booked
)
GROUP BY access_type, lead_days
