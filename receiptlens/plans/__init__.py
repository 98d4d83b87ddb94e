"""Batch jobs that read stored inputs, apply operators, write outputs and report results."""
