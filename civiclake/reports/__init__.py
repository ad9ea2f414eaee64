"""Dashboard datasets derived from the Gold tables, with one module per page."""
