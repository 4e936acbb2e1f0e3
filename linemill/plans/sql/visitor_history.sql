-- uses: visits
SELECT visitor, min(ts) AS first_appt, max(ts) AS last_appt, count(ts) AS appointments,
    concat_ws(chr(9), visitor,
        coalesce(strftime(min(ts), '%m/%d/%Y %I:%M'), '01/01/3000 12:00'),
        coalesce(strftime(max(ts), '%m/%d/%Y %I:%M'), '01/01/1000 12:00'),
        count(ts)
    ) AS report_line
FROM (
    SELECT f[2] || ' ' || f[3] || ' ' || f[1] || ' ' AS visitor,
        appt_ts - to_hours(if(regexp_matches(f[12], '^[^:]* 0*12:'), 12, 0)) AS ts
    FROM visits
)
GROUP BY visitor
