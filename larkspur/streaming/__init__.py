"""Structured Streaming forms of the polling jobs.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint, appends to a Parquet sink and can be stopped and restarted
without losing or repeating output.
"""
