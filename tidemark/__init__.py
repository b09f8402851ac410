"""tidemark: a daily equity-signal pipeline expressed as Spark DataFrame jobs.

Landed provider responses become raw tables; raw tables become staged views,
daily facts and a feature table; a per-symbol next-day direction classifier is
trained and scored for every symbol at once; serving queries answer dashboard
questions over the prediction and metric logs.  Every operator is a function
from DataFrames to a DataFrame, so Catalyst sees one plan per job.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value when Spark sends Python work
    to executors, so workers need not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
