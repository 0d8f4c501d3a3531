"""Models trained on GPS pings. Each model is a table, fitted with aggregations and applied with joins."""
