"""Incremental jobs that process only new files, even across restarts.

Rows may arrive weeks late and must never be dropped, so no job uses a watermark. Long-lived state
is stored in partitioned lake tables, where each batch touches only its own date partitions.
"""
