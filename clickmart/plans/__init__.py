"""Scheduler entry points: jobs that chain operators and write their results."""
