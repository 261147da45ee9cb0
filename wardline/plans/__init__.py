"""The hospital jobs and queries, by subject.

In each subpackage, ``queries`` holds the entry points that take a session and a data folder. The
other modules hold the work itself, as functions of DataFrames or of a store.
"""
