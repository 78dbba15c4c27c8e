"""jamtrail: Spark jobs for archives of traffic-jam feed snapshots.

A jam feed is polled every few minutes; each poll (a snapshot) is a JSON
object whose ``jams`` array describes the current jams, each with a ``uuid``
that recurs for as long as the jam lasts.  This package turns such archives
into tables and models, entirely as DataFrame operations:

* ``sources``    -- read the archive (JSON Lines files or a lines table,
                    one-document snapshot trees, CSV) and write sinks.
* ``functions``  -- column expressions: time parsing, line endpoints,
                    sentinel/NA handling, glob matching, JSON validity.
* ``operators``  -- DataFrame -> DataFrame building blocks: file validity,
                    observation flattening, lifetime aggregation and merge,
                    null cleaning, distributed ordering, encodings, reports.
* ``model``      -- duration features, seeded splits, standardisation and a
                    data-parallel multilayer-perceptron regressor.
* ``plans``      -- end-to-end jobs (lifetimes, observation cleaning, model
                    training) and the named query catalogue.
* ``streaming``  -- the same results maintained incrementally from a stream
                    of arriving feed lines or documents.
"""

__version__ = "0.1.0"
