"""Plans: the matching composition, the import pipeline, the table store and query jobs."""
