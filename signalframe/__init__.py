"""Buy signals, features, models and monitoring for fund prices, on Apache Spark."""

import sys

from pyspark import cloudpickle

from signalframe.config import DEFAULTS, Settings, load_settings
from signalframe.functions.windows import DAILY, TICKS, Series
from signalframe.session import build_session

__all__ = [
    "DAILY",
    "DEFAULTS",
    "TICKS",
    "Series",
    "Settings",
    "build_session",
    "load_settings",
]

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
