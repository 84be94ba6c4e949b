"""Column expressions (dates, codes, flags) built from Spark built-ins."""
