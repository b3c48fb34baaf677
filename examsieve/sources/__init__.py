"""I/O for input tables, extract files, reports, persisted tables and scratch directories."""
