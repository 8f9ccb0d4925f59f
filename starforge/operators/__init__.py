"""DataFrame-to-DataFrame operators: versions, cleaning, merges, SCD2, facts, metrics."""
