"""Selective erasure of personal data from event archives, on Spark."""
