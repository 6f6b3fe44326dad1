"""Restartable batch jobs that read input, apply operators and write the results."""
