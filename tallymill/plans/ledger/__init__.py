"""Blockchain logs: decode events, keep transfers and owners up to date, and compute balances and summaries."""
