"""Column expressions shared by the jobs (text cleaning, field counts, day keys, null defaults, hashes)."""
