"""Order transforms: enrichment, quality rules, gold aggregates and reports."""
