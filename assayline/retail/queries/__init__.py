"""Retail jobs that each build one result directly from the raw Parquet tables in ``data_dir``.

Jobs that accept ``output_dir`` validate the table against its rules, publish it there and return
the stored rows. If ``output_dir`` is omitted, they publish to a new folder in the shared directory.
"""
