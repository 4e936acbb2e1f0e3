-- uses: visits
SELECT name[1] AS name_last, name[2] AS name_first, name[3] AS name_mid,
    min(appt_ts) AS first_appt, max(appt_ts) AS last_appt,
    count(DISTINCT appt_ts) AS appointments, count(DISTINCT f[1:3]) AS spellings
FROM (
    SELECT *, [
        lower(regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) FOR part IN f[1:3]
    ] AS name
    FROM booked
)
WHERE name != ['', '', '']
GROUP BY ALL
