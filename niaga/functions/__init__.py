"""Column expressions shared by the jobs: exact money arithmetic, text and JSON helpers."""
