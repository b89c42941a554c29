"""docrisk: screen PDF document collections and audit the labelled feature data
behind a malware classifier, as Spark DataFrame jobs.

Sub-packages:

- ``sources``: reading feature tables, scanning document folders, sinks.
- ``functions``: column builders (hash units, lossy decoding, keyword
  counters) and small numeric helpers for p-values.
- ``operators``: DataFrame-in, DataFrame-out building blocks (de-duplication,
  long/counts shapes, exact running totals, selectors, tests, metrics, models).
- ``plans``: end-to-end jobs that take a folder of tables and return a report.
- ``streaming``: Structured Streaming versions of extraction and scoring.
"""

__version__ = "0.1.0"
