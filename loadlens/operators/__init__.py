"""DataFrame operators.  Each takes and returns DataFrames keyed by athlete."""
