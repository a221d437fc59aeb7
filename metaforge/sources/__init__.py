"""Readers with declared schemas, JSON export splitting and table sinks."""
