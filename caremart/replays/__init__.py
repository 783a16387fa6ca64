"""Replay warehouse loads against historical source data in a scratch warehouse.

Sources record when each row became available. A replay runs a load on a source snapshot as of
`first_run`, reruns it on the current data, and returns the stored result. This shows how a load
schedule handles real data, including late-arriving rows, without modifying a live warehouse.
"""
