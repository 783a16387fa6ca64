"""Hospital business rules, each defined once as a DataFrame transformation.

Batch loads, streams, reports and models share these definitions to keep their results consistent.
"""
