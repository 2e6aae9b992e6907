"""Models of solar output and radiation, fitted from Spark aggregates."""
