"""Batch jobs. Each reads its inputs, composes operators and commits the result to a store.

Jobs are idempotent and safe to rerun after an interruption at any point: readers keep seeing the last committed
version of every table, and a rerun produces no duplicate rows or messages.
"""
