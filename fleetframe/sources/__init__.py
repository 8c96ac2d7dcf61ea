"""Data sources and sinks: input schemas, stored tables and shared scratch space."""
