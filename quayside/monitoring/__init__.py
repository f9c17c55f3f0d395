"""Health monitoring for API pulls, loads and consumers."""
