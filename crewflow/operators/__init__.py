"""DataFrame-to-DataFrame operators over the dispatch tables."""
