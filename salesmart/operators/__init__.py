"""DataFrame-to-DataFrame steps: numbering, cleaning, dedup, sampling, dimensions, facts, audits, marts."""
