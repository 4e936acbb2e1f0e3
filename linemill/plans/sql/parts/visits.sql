visit_fields AS (
    SELECT *, string_split(line || repeat(',', 23), ',') AS f FROM visit_lines WHERE line != ''
),
-- The arrival, exit, appointment, end, cancellation and booking times.
visit_times AS (
    SELECT *, [CASE WHEN year(ts) BETWEEN 1 AND 9999 THEN ts END FOR ts IN [
        TIMESTAMP '0001-01-01' + to_months(n[3] * 12 + n[1] - 13)
            + to_minutes(((n[2] - 1) * 24 + n[4]) * 60 + n[5])
        FOR n IN [
            regexp_extract_all(
                regexp_extract(field, '^[ \t]*\d{1,4}/\d{1,4}/\d{1,4} +\d{1,4}:\d{1,4}'), '\d+'
            )::INT[]
            FOR field IN [f[7], f[9], f[12], f[13], f[14], f[11]]
        ]
    ]] AS t
    FROM visit_fields
),
visits AS (
    SELECT line_id, file_date, feed, line, f,
        f[1] || ' ' || f[2] || ' ' || f[3] AS visitor, f[20] || ' ' || f[21] AS visitee,
        f[4] AS booking, f[22] AS building,
        t[1] AS arrival_ts, t[2] AS exit_ts, t[3] AS appt_ts, t[4] AS end_ts, t[5] AS cancelled_ts,
        t[6] AS booked_ts, date_diff('minute', t[1], t[3]) AS minutes_early
    FROM visit_times
),
booked AS (SELECT *, appt_ts::DATE AS day FROM visits WHERE appt_ts IS NOT NULL),
timed AS (
    SELECT *, hour(appt_ts)::INT AS hour FROM booked
    WHERE minutes_early > -1440 AND minutes_early <= 1440
)
