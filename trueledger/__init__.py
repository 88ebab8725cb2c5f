"""trueledger: data quality, reconciliation and sales analytics as Spark DataFrame jobs.

Subpackages:

- :mod:`trueledger.functions` — scalar column functions (parsing, money, tolerances);
- :mod:`trueledger.sources` — scans, sinks and layered table storage;
- :mod:`trueledger.operators` — generic DataFrame operators (row numbers and ranks, profiling,
  quality checks, drift, merges, sketches, graph components);
- :mod:`trueledger.plans` — the jobs built from them over the business feeds;
- :mod:`trueledger.streaming` — incremental forms of ingest, deduplication, revenue and alerts.
"""

__version__ = "0.1.0"
