"""Column-level functions: text, time and quality predicates."""
