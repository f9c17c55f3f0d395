"""Synthetic test data and brute-force expected results, independent of the library's own logic."""
