"""Business reports over the sales history."""
