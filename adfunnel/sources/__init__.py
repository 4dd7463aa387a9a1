"""Data sources and sinks: the warehouse tables, the result store and plain files."""
