"""Batch jobs that modify stored tables.

A job that takes a ``run_id`` is resumable: it can be interrupted at any point and rerun with the
same id to complete the remaining steps. New work requires a new id.
"""
