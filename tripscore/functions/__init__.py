"""Column expressions shared by the jobs: flight scores, the 365-day calendar ring, code lists."""
