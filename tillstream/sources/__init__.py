"""Data sources and sinks: input tables, topics and restart-safe output tables."""
