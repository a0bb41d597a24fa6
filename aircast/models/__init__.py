"""Training, scoring and explaining the AQI forecasters."""
