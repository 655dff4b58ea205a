"""Batch jobs that read inputs, compose the operators and write their results."""
