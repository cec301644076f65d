"""Data sources and sinks: extracts, landing files and warehouse tables."""
