"""End-to-end pipelines that ingest, clean, store and update trips."""
