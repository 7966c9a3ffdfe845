"""Model training and inference: global regressors shared across all series, and per-series forecasters."""
