"""Sources: typed table reads, CSV list files, row stamping and the pending-file queue."""
