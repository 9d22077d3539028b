"""rivulet: Spark jobs for a social-post message stream and a daily price snapshot.

The package is a set of ``DataFrame -> DataFrame`` building blocks plus the jobs composed from them:

* ``sources``    readers of the message log, the landed feed, price bars and staged CSV objects, and the
                 writers of append-only tables, CSV staging folders and replaceable snapshots.
* ``functions``  column expressions: strict JSON decoding, typing to the raw post schema, whole-word
                 keyword matching, time windows.
* ``operators``  relational steps: keyed windowed counts, late-data replay, price pivots, ordered numbering.
* ``plans``      the batch jobs, each a function of ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming``  the same jobs as Structured Streaming queries with checkpoints.
"""

__version__ = "0.1.0"
