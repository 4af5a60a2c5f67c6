"""Data sources and sinks: tables, topics, landing zones and databases."""
