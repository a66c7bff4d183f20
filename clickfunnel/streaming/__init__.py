"""Structured Streaming jobs: continuous ingest, session rollups, per-day funnels, hourly token counts."""
