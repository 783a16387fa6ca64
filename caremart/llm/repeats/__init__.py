"""Exact substring deduplication using a distributed sparse suffix array."""
