"""Data tests, audits and change tracking for the warehouse."""
