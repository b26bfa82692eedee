"""DataFrame-to-DataFrame operators: keyed merges, cells, terms, graphs, sketches."""
