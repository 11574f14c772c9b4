"""Data quality: the suite that runs after each refresh, and audits of the raw layer, the feeds and the snapshot."""
