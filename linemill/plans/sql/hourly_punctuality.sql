-- uses: hours
SELECT *, printf('%02d', hour) || chr(9) || concat_ws(', ',
    visits,
    late, round(coalesce(avg_late_min, 0)::DECIMAL(30, 10), 1),
    early, round(coalesce(avg_early_min, 0)::DECIMAL(30, 10), 1),
    round(avg_abs_min::DECIMAL(30, 10), 1)
) AS report_line
FROM hours
