-- uses: best_words
word_stats AS (
    SELECT
        unnest(['Mean', 'Sum', 'Minimum', 'Maximum', 'Variance']) AS stat,
        unnest([mean, sum(count), min(count), max(count),
                sum((count - mean) * (count - mean)) // 10])::BIGINT AS value,
        unnest([1, 2, 3, 4, 5]) AS position
    FROM (SELECT count, sum(count) OVER () // 10 AS mean FROM best_words)
    GROUP BY mean
)
