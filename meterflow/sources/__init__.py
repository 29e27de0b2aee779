"""Readers and writers for the export service, CSV reports, the staging directory and tables."""
