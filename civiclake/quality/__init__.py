"""Data quality: declarative checks, per-layer suites and quality gates, and audits."""
