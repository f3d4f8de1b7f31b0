"""Models trained on scores, tags and assignments. Spark scans the rows; only fixed-size aggregates are collected."""
