"""Sinks: idempotent per-batch tables, topics, quarantine tables and the table catalog."""
