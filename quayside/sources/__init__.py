"""Readers for landed API responses, topic messages and staging tables, all with explicit schemas."""
