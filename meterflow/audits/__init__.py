"""Audits of deliveries and the stored table for data loss, changes and coverage gaps."""
