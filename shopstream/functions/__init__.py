"""Column expressions shared by the jobs: time, text, hashing and ratios."""
