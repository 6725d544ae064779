"""Declared schemas, table readers and partitioned sinks."""
