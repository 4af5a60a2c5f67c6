"""Column expressions shared by all jobs: timestamps, numbers, tariffs, and JSON and CSV parsing."""
