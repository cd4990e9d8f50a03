"""Building and searching the vector store of sales documents."""
