"""Readers with declared schemas, and table sinks."""
