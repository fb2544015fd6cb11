"""End-to-end plans: statement reports, ledger changes, imports and audits.

``statement`` works on DataFrames; ``reports``, ``maintenance``,
``entry_form``, ``ingest``, ``audits`` and ``sessions`` hold the jobs that read
a folder of stored tables and return the result frame; ``sql`` holds one
result SQL file per job.
"""
