"""Restartable streaming jobs that incrementally update tables as reports and messages arrive."""
