"""Batch jobs: each reads its inputs, writes to a store, and is safe to rerun after an interruption at any point."""
