"""Column expressions shared by the operators: payload checks, decoding, time."""
