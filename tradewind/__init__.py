"""tradewind: stock-trade and financial-news analytics on Apache Spark.

The library turns raw message topics into typed trade and news tables,
keeps running share volumes and top-N leaderboards per industry, summarises
customer activity over sliding windows, pairs that activity with the latest
news, masks card numbers and routes trades into document indexes with upserts
and deletes.  Every job is a DataFrame plan that runs the same way on a laptop
and on a cluster; the stateful ones also have Structured Streaming forms.

Packages:

* ``sources``   -- table readers, topic framing, Avro body codec.
* ``functions`` -- column expressions (timestamps, ids, JSON, cards, lines).
* ``operators`` -- DataFrame -> DataFrame building blocks (dedup, running
  aggregates, top-N, sliding windows, latest-value pairing, folds, upserts).
* ``plans``     -- the jobs, each a function of (spark, table folder).
* ``streaming`` -- Structured Streaming forms of the stateful jobs.
* ``sinks``     -- document-index and topic-folder writers.
"""

import sys

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_code_by_value() -> None:
    """Pickle this package's functions by value into Python tasks.

    The few Python stages (Avro bodies, the leaderboard fold, streaming
    state) run functions of this package on executors.  Registering the
    package with PySpark's cloudpickle sends their code along with the task,
    so executors need no installed copy; ``--py-files`` works as well.
    """
    from pyspark import cloudpickle

    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_ship_code_by_value()
