"""Column expressions and small per-value helpers used by the operators."""
