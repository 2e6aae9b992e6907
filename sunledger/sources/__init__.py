"""Data sources and sinks: tables, file folders and the weather service."""
