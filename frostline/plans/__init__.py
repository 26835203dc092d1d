"""End-to-end jobs: validated report runs, batch ingest, request batches and the latest-record table."""
