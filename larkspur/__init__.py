"""larkspur: incremental loading, validated ingestion, lookup enrichment, change
detection and alerting, written as Spark DataFrame and Structured Streaming jobs.

Layout:

- ``sources``: readers for the landed tables and streams.
- ``sinks``: table writes (append, versioned replace, per-run partitions),
  exports and the message outbox.
- ``functions``: column expressions (text cleaning, dates, JSON, crypto, rates).
- ``operators``: DataFrame-to-DataFrame building blocks, grouped by domain.
- ``plans``: end-to-end jobs that read tables from a folder and run the operators.
- ``streaming``: Structured Streaming forms of the polling jobs.
"""

__all__ = ["sources", "sinks", "functions", "operators", "plans", "streaming"]
