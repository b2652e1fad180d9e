"""DataFrame operators: enrichment, reports, feeds, checks and analytics."""
