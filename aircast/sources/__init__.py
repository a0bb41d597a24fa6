"""Table loading, provider payload parsing, CSV export and the feature store."""
