"""Predictive models.

Each model is fitted from aggregated counts, so training scans the requests once. Its parameters are
stored, versioned and inspected as a regular table. Scoring is a join with that table.
"""
