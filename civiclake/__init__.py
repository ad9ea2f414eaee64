"""Bronze, Silver and Gold jobs, quality gates and reports for a city's service requests."""
