"""Column expression helpers that take and return Spark columns without triggering a shuffle."""
