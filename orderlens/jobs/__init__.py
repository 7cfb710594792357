"""Jobs that persist their output: ingestion, model builds and refreshes, quality gate and studies.

Every job is idempotent: rerunning it after an interruption yields the same tables as a clean run.
"""
