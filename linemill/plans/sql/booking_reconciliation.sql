-- uses: visits
SELECT booking, arg_max(visitee, line_id) AS visitee, arg_max_null(size, line_id) AS booked_size,
    count(*) AS listed, listed = booked_size AS size_matches, count(cancelled_ts) AS cancelled,
    count(*) FILTER (came) AS arrived, listed - cancelled - arrived AS no_shows,
    count(*) FILTER (came AND (exit_ts IS NULL OR exit_ts < arrival_ts)) AS not_signed_out
FROM (
    SELECT *, cancelled_ts IS NULL AND arrival_ts IS NOT NULL AS came,
        if(regexp_full_match(f[15], '[+-]?[0-9]+'), try_cast(f[15] AS BIGINT), NULL) AS size
    FROM booked WHERE booking != ''
    QUALIFY line_id = max(line_id) OVER (PARTITION BY booking, visitor)
)
GROUP BY booking
