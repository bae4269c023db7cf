"""Query plans: each function takes (spark, data_root) and returns a DataFrame."""
