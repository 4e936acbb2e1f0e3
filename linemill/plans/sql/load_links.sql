-- uses: numbered_adjacency
SELECT line_id, page, links FROM adjacency
