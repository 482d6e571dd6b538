"""DataFrame-to-DataFrame operators: cleaning, checks, star schema, analyses,
measures, report tables and approximate variants."""
