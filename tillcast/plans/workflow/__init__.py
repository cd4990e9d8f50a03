"""The six pipeline stages from raw files to models, reports and the retrieval store."""
