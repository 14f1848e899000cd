"""Batch jobs that write data: the erasure job, its variants and their supporting stores."""
