"""Dashboards and reports. Functions that take `source_dir` do not need a persisted warehouse."""
