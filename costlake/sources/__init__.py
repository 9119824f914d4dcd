"""Data sources and sinks: input tables, lake tables, streams, the catalog and databases."""
