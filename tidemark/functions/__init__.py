"""Column expressions shared by the jobs: event time, days, hashing, text."""
