"""Jobs that read a data directory, optionally make requests, and write output tables.

Each job returns its main result, read back from its output. ``out_dir`` defaults to a new
directory under ``spark.checkpoint.dir``; pass the same ``out_dir`` to resume a previous run.
"""
