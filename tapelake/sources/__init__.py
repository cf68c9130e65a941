"""Data sources and sinks: inputs, lake tables, exports and databases."""
