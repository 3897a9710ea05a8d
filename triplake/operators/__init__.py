"""DataFrame-to-DataFrame operators: cleaning, models, checks, profiling, reports, ingestion."""
