"""Warehouse load jobs and their execution order during a refresh."""
