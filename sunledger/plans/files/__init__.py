"""Loading and saving CSV history and JSON forecasts."""
