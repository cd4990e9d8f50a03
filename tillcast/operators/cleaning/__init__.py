"""Parse raw exports and clean sales data for modeling."""
