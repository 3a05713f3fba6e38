"""Data sources and sinks: tables, files and HTTP."""
