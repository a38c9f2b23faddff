"""End-to-end batch jobs: daily mapping, graph store maintenance, log ingestion and backfills."""
