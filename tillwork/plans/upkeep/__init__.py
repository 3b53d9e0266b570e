"""Maintenance jobs that load, validate, import and clean up datasets."""
