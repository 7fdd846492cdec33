"""Real-time pipeline: Structured Streaming queries and the tables they maintain."""
