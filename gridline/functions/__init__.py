"""Column-level helpers used by the loads and reports."""
