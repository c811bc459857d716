"""Filter, rank, publish, compare and update the token registry table."""
