"""Row-by-row reference implementations for queries that have no SQL version, each named after its query."""
