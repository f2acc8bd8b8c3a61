"""Data sources and sinks: landed frames, topics, tables and the catalog."""
