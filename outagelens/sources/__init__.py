"""Data sources and sinks: input tables, landing folders, workbooks and stored output."""
