"""Models trained on the log: bot detection, segments, anomalies, forecasts, recommendations."""
