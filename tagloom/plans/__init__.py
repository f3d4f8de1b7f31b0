"""End-to-end jobs that read and write a `Store` and can be safely restarted after an interruption at any point."""
