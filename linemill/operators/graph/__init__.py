"""Link graph analyses.

Each takes an *adjacency* DataFrame with one row per crawled line: ``page`` and a ``links`` array.
Multiple rows for the same page are combined. A page is *declared* if it has a row; the graph's
nodes are the declared pages plus all link targets. Ids are integers or strings.
"""
