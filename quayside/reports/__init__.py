"""Business reports on the staged marketplace data. Amounts are summed as decimals and returned as doubles."""
