"""Text corpus preprocessing for language model training: filter, deduplicate, redact, tokenize.

Operators take a DataFrame with `doc_id` and `text` and normalize it as described in
`corpus.documents`. Nothing else in the library imports this package.
"""
