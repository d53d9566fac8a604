"""Log analytics and per-service anomaly detection on Apache Spark."""

import sys

from pyspark import cloudpickle

from logrove.session import build_session, configure

# Pickle the package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["build_session", "configure"]
