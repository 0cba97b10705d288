"""End-to-end jobs that run the steps from landing tables to the warehouse in dependency order.

Each load is a single transaction. Readers see the previous snapshot until the load commits. An
interrupted job leaves only orphaned files behind, so it is safe to rerun.
"""
