"""Data sources and sinks: landing files, warehouse tables, CSV, databases and the API."""
