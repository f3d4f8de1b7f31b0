"""Reports on the feed, thresholds, groups and their history, implemented as DataFrame transformations."""
