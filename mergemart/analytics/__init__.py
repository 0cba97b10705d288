"""Delivery reports: cycle time, throughput, review coverage, contributors and test files.

Data can be heavily skewed by repository, so windows partitioned by repository only run over rows
that are already aggregated by day or week.
"""
