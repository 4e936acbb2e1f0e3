-- uses: visits
, stays AS (
    SELECT min(line_id) AS stay, building, arrival_ts, exit_ts FROM visits
    WHERE date_diff('minute', arrival_ts, exit_ts) BETWEEN 1 AND 1440
    GROUP BY visitor, building, arrival_ts, exit_ts
),
covered AS (
    SELECT *, minute::DATE AS day
    FROM (SELECT *, unnest(range(arrival_ts, exit_ts, to_minutes(1))) AS minute FROM stays)
),
present AS (SELECT building, day, minute, count(*) AS peak FROM covered GROUP BY ALL),
days AS (SELECT building, day, count(DISTINCT stay) AS stays FROM covered GROUP BY ALL)
SELECT building, day, stays, peak, minute AS peak_at FROM days JOIN present USING (building, day)
QUALIFY row_number() OVER (PARTITION BY building, day ORDER BY peak DESC, minute) = 1
