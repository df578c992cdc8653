"""DataFrame-to-DataFrame operators: batch checks, facts, ranking, reports, audits, sketches."""
