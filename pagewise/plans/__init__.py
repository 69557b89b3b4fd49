"""Job definitions: each function takes ``(spark, tables_dir)`` and returns the job's result.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that must persist something (saved tables, quarantine tables, PDF
files) write under the session's shared folder.
"""
