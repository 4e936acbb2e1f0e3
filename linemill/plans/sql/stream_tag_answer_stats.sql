-- uses: cases
SELECT * FROM tag_stats
