"""Funnel, channel, market and customer reports used by the dashboard."""
