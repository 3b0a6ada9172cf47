"""Ready-to-run queries: each binds a job to a folder of input tables, as a function of (spark, data_dir).

Input files are never modified. A query that writes output creates its own store or export folder under
the shared checkpoint folder, and returns the data read back from there. To persist a catalogue across
runs, use the jobs in `plans` and `streaming` with a `Store`, or the command line.
"""
