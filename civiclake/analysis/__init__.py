"""Analyses beyond the dashboard: backlog, trends, geography, incidents and late-arriving data."""
