"""DataFrame transformations used by the jobs. None of them reads or writes a stored table."""
