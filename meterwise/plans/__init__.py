"""Composite dataflows: the trip transform, the ETL entry points and the query runners."""
