"""PII detection by weak supervision: labelers vote, and a label model estimates their accuracy."""
