"""DataFrame-to-DataFrame operators: counting, folding, merging, retention."""
