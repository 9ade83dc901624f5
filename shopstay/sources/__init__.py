"""Table scans, feed-file parsing and snapshot writing."""
