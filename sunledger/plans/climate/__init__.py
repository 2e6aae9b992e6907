"""Weather summaries."""
