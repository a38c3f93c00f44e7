"""DataFrame operators: deduplication, quality rules, gates, catalog maintenance."""
