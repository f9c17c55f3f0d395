"""Structured Streaming jobs whose results are independent of batch boundaries, redeliveries and arrival delays.

Each ``start_*`` function takes a streaming DataFrame from a file or Kafka source and returns the running
query. The query stops once all available data is processed, unless ``every`` sets a trigger interval such as
``"1 minute"``. Each ``stream_*`` function runs a query over a dataset's available data and returns its output.
"""
