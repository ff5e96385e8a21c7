"""DataFrame-to-DataFrame operators: feed parsing, history parsing, lookup,
enrichment, time series and analytics."""
