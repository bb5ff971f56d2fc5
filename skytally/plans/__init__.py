"""Idempotent batch jobs that apply operators to a store's tables."""
