"""Schemas, readers and writers for the raw log, the CSV exports and the stage tables."""
