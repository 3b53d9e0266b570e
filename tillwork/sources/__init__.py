"""Data sources and sinks for the retail chain."""
