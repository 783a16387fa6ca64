"""Schemas and Parquet/CSV readers for the hospital and laboratory source data."""
