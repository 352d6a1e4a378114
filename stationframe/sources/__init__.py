"""Schemas, file sources and sinks, and parsing of the raw delivered feed lines."""
