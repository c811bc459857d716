"""Live status, pagination, search and updates for stakes (a ship's entry into a timed trial)."""
