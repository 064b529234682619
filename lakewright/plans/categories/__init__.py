"""Video category lists: nested JSON documents fetched as repeated snapshots for each region."""
