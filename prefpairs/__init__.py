"""Pairwise training samples for a news-feed recommender, built with Spark.

The package turns click and impression logs into rows ``(uid, pos_item,
neg_item, show_ts)``: "this user clicked ``pos_item`` in preference to
``neg_item``, which was shown near it".  Every operator is a function from
DataFrames to DataFrames made of Spark's built-in expressions, so Catalyst
plans, prunes and pushes down the whole job.

Subpackages:

* ``functions``  - column expressions (identifier and time-key rules).
* ``sources``    - readers and writers of the delimited log and pair formats.
* ``operators``  - table-level operators: filters, as-of joins, band joins,
  cleaning anti joins, rollups, top-k, sampling, graph labels, ranking.
* ``plans``      - named jobs and reports that read a folder of tables.
* ``streaming``  - Structured Streaming versions of the traffic and pair jobs.
"""

__version__ = "0.1.0"
