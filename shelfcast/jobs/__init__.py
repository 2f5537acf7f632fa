"""Batch jobs that publish their results and are safe to rerun after an interruption."""
