"""encore: Spark jobs that prepare and monitor data for session-based music recommenders.

The package ingests catalog CSV exports and tab-separated entity logs, validates tables
against named rules, normalizes audio features, turns listening sessions into versioned
train/test sequences, and turns live player feedback into model inputs and drift metrics.

Layout:

- ``functions``: column expressions (number parsing, relation decoding, ratio cleaning).
- ``operators``: ``DataFrame -> DataFrame`` steps (sessions, pruning, ranking, splits, rules,
  features, entities, feedback, drift).
- ``sources`` and ``sinks``: readers and writers at the edges of the jobs.
- ``plans``: whole jobs composed from the operators, plus one ``(spark, root)`` function per
  job that runs it over the tables stored under ``root``.
- ``streaming``: Structured Streaming versions of the feedback collector and drift monitor.
"""

__version__ = "0.1.0"
