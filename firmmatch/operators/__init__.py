"""DataFrame operators: staging, blocking, scoring, resolution, checks and reports."""
