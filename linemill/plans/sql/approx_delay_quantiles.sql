-- uses: visits
SELECT hour, visits,
    sorted[(1 * visits + 99) // 100] AS p01,
    sorted[(10 * visits + 99) // 100] AS p10,
    sorted[(50 * visits + 99) // 100] AS p50,
    sorted[(90 * visits + 99) // 100] AS p90,
    sorted[(99 * visits + 99) // 100] AS p99
FROM (
    SELECT hour, count(*) AS visits, list_sort(list(minutes_early)) AS sorted FROM timed GROUP BY 1
)
