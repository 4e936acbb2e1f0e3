-- uses: visits
SELECT booking, visitor, line_id, visitee, appt_ts, minutes_early FROM booked WHERE booking != ''
QUALIFY line_id = max(line_id) OVER (PARTITION BY booking, visitor) AND cancelled_ts IS NULL
