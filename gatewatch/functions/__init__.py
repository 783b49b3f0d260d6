"""Column expressions shared by the jobs: decoding, event time, text rules."""
