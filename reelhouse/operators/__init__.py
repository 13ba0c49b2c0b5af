"""Generic DataFrame operators used by the catalogue jobs."""
