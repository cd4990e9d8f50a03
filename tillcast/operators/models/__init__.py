"""Row-level demand models: training, scoring, evaluation and feature attribution."""
