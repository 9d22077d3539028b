"""Batch jobs. Each public function takes ``(spark, tables_dir)`` — a session and the folder holding the
landed tables as ``<name>.parquet`` — and returns a DataFrame. Jobs that write (appends, publishing, CSV
staging, snapshots) write to a fresh folder under the session's checkpoint folder and return what they read
back."""
