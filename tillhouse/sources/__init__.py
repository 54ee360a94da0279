"""Data sources and sinks: landing tables, export files, databases and warehouse tables."""
