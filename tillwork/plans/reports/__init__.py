"""Operational reports and lookups."""
