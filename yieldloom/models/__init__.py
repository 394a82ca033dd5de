"""Models trained on the market history: rate curves, forecasts, segments and anomalies."""
