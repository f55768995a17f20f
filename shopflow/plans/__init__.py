"""End-to-end jobs: the five count analyses, their SQL forms, reports, ingest and comparisons."""
