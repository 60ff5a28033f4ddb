"""Data sources and sinks: input tables, object storage, databases, topics and models."""
