"""pricewatch: marketplace price monitoring on Spark.

Saved searches and captured search answers become subscriber snapshots,
snapshots are compared with an append-only price history, and significant
moves become ready-to-send alert payloads.  Every step is a DataFrame
operator, so the same code runs as one batch, as a replay of an archive, or
as a Structured Streaming job.

Modules:

* ``sources``    - table readers and writers (history store, outbox, files)
* ``functions``  - Column expressions (JSON reads, stamps, message text)
* ``operators``  - DataFrame -> DataFrame building blocks
* ``plans``      - whole jobs: one monitoring run, replays and backfills
* ``streaming``  - incremental versions of the replay and snapshot jobs
* ``jobs``       - one function per named job, taking (spark, tables_dir)
"""

KEY = ("market", "good_id")


def _ship_with_udfs() -> None:
    # Python UDFs and state functions reference helpers in this package.
    # Pickling the package by value sends those helpers with each UDF, so
    # executors need no installed copy of it.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_udfs()
