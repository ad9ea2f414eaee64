"""Source readers for Parquet tables, rule tables, landed JSON and the remote API."""
