"""Model training, evaluation and inference."""
