"""Readers and writers: input tables, CSV exports, the feature store and reports."""
