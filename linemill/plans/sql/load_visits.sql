-- uses: visits
SELECT line_id, f[1] AS name_last, f[2] AS name_first, f[3] AS name_mid, f[20] AS visitee_last,
    f[21] AS visitee_first, appt_ts, arrival_ts IS NOT NULL AS arrived, minutes_early
FROM visits
