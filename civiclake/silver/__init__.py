"""Silver layer: one cleaned and enriched row per request, with data quality flags."""
