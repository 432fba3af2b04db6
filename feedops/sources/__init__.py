"""Data sources and sinks: input tables, folders of plain files, and the loads that jobs write."""
