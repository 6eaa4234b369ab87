"""Data sources and sinks: input tables, topics, lake layers and versioned tables."""
