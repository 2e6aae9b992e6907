"""End-to-end pipeline from raw inputs to predictions."""
