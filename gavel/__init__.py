"""gavel: auction-marketplace analytics on Apache Spark.

Turns a marketplace snapshot (users, categories, products, bids, images,
questions, feedback, orders) and its event logs (bid commands, order events,
notification messages) into prices, winners, bid ledgers, catalogue views,
account views, order state and notification outboxes, in batch and with
Structured Streaming.

Layout:
  sources/    typed table loading and command-log ingestion
  functions/  column-expression helpers (masking, search tokens, money, signing)
  operators/  DataFrame -> DataFrame operators, one per marketplace computation
  plans/      jobs that load tables from a location and run operators with
              their documented parameters
  streaming/  Structured Streaming versions of the order-dependent jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Functions that run inside Spark tasks (folds, numbering) are pickled by
    value, so executors need no installed copy of this package."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
