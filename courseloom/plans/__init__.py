"""Batch jobs and reports, implemented as functions over DataFrames and stores."""
