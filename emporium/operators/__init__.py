"""General DataFrame operators: profiling, checks, constraints, keys, sketches."""
