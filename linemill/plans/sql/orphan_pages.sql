-- uses: numbered_adjacency, graph
SELECT page FROM adjacency EXCEPT SELECT dst FROM edges
