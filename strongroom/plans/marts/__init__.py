"""Aggregated reports on sales, supply and account activity."""
