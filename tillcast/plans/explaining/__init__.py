"""Model explainability and feature attribution."""
