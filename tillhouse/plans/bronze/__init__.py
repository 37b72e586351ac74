"""Bronze jobs that ingest landing files and quarantine rows with no ingestion time."""
