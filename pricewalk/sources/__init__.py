"""Data sources and sinks: snapshots, the warehouse, CSV files, databases and exports."""
