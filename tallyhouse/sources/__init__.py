"""Data sources and sinks: document files, warehouse tables and scratch space."""
