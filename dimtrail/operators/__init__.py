"""DataFrame -> DataFrame operators: the Type 2 merge, key checks, history
analytics, snapshot comparison, fact lookups and skew-safe joins."""
