"""Next-hour price forecasting: features, time-series validation, models and diagnostics."""
