"""Business metrics. Unless noted otherwise, inputs are sales rows or finer-grained aggregates."""
