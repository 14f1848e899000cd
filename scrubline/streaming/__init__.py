"""Structured Streaming jobs for the live feed and newly filed criteria.

Late records must not be dropped and criteria never expire, so watermarks cannot be used to evict
state. The jobs therefore keep their state in partitioned tables, where each micro-batch touches
only the partitions it needs, and make every write idempotent across restarts.
"""
