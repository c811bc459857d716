"""Company indicators: load yearly CSV files, filter out deregistered companies, enrich, score and export."""
