"""Table readers and writers, result cleaning and validation, and season-sheet ingest."""
