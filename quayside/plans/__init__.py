"""Batch jobs that write data: staging loads and related pipelines."""
