"""Feature engineering for sales data."""
