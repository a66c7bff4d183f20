"""DataFrame-in, DataFrame-out operators: ingest, session rollups, funnels, requests and reports."""
