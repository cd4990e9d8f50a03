"""Index sales summaries as searchable documents and retrieve those relevant to a query."""
