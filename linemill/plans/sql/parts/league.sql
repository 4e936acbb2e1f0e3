league AS (
    SELECT DISTINCT try_cast(line AS BIGINT) AS page FROM league_lines
    WHERE regexp_full_match(line, '[+-]?[0-9]+') AND try_cast(line AS BIGINT) IS NOT NULL
)
