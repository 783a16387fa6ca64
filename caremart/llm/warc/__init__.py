"""Web archives (WARC, ISO 28500): a Spark data source, a writer, and deduplicated page archives."""
