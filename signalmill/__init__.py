"""Spark jobs that turn raw feeds into reports, forecasts and notices.

``sources`` handles I/O, ``functions`` contains column expressions, ``operators`` and ``models`` contain reusable
DataFrame transformations, and ``plans`` and ``streaming`` assemble them into batch and streaming jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that run inside tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
