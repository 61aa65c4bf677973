"""Jobs: each takes a session and the folder of stored tables and returns a DataFrame.

A job composes operators over the stored tables (or over the tables earlier
jobs would have written).  Reference SQL beside a job states its result over
the same tables for tests.
"""
