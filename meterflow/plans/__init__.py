"""Batch jobs that load delivered reports into the readings table."""
