"""Feature engineering on the sales history."""
