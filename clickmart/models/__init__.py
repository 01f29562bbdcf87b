"""Models trained on the event log: purchase propensity, value forecasting and clustering."""
