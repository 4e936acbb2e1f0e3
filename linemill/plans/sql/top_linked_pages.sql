-- uses: most_linked
SELECT * FROM most_linked
