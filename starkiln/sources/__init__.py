"""Table sources and sinks: folders, catalogs, databases and JSON lines."""
