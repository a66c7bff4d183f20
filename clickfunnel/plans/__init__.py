"""End-to-end jobs: each takes a session and a dataset folder and returns its result.

The jobs bind the standard report parameters (stored runs, date ranges, the
shop's purchase funnel) to the operators and perform the writes the job is
responsible for (event tables, rollup runs, CSV reports) under the session's
shared scratch folder.
"""
