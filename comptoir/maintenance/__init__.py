"""Table maintenance jobs: full refreshes and incremental updates from the change log."""
