"""Data sources and sinks: input tables, the catalogue store and exports."""
