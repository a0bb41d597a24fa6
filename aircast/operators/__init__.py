"""DataFrame operators: cleaning, features, daily tables, analytics, forecasts, registry."""
