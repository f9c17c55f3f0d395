"""Sinks for versioned folders, staging tables, topics and external databases."""
