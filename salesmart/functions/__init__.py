"""Column expressions built from Spark's own functions; each takes and returns a Column."""
