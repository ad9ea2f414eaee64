"""Gold: a star schema of one fact table, three dimensions and the marts aggregated from them."""
