"""Model training and inference on credits data."""
