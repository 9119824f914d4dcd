"""Cost forecasting, trend estimation and machine learning models."""
