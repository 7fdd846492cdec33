"""Data sources and sinks: archive files, topics, tables and databases."""
