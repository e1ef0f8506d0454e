"""DataFrame transformations.

Operators that accept `by` group on those columns and process each group independently, so one job can
handle any number of batches. Without `by`, the entire DataFrame is treated as a single group.
"""
