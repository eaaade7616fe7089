"""Readers for landed topics, rule tables and log folders."""
