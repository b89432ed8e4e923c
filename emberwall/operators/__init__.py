"""DataFrame transforms: parsing, normalisation, enrichment, lookups, routing and aggregation."""
