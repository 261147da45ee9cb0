"""Hospital and state trends: reporting patterns, capacity strain, COVID waves and rating changes.

Windows over facts and snapshots are partitioned by hospital. Both tables are keyed by hospital and
date, so partition size is bounded by the number of dates, regardless of the number of hospitals.
"""
