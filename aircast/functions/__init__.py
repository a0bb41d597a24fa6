"""Column expressions: AQI scales and bands, time handling, exact statistics."""
