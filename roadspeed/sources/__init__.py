"""Readers: project tables, history lines, landed snapshots, endpoints, message logs."""
