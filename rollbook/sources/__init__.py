"""Data sources and sinks: input tables, file formats and stored results."""
