"""Persisted tables that deliveries update incrementally, without recomputing unaffected rows."""
