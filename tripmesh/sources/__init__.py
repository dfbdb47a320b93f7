"""Readers and writers for raw files, the Silver and Gold tables, the catalog and the dashboard feed."""
