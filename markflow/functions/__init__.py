"""Column expressions and row predicates built from Spark built-ins."""
