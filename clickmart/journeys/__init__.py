"""Analyses that depend on the order of events: visits, paths, attribution and cohorts."""
