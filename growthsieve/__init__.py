"""Growth screening of listed companies on Apache Spark.

The layers, from the bottom up: ``functions`` (column expressions), ``sources`` and ``sinks`` (reading and
writing), ``operators`` and ``models`` (DataFrame transformations), ``plans`` and ``streaming`` (jobs that
keep a store up to date) and ``queries`` (predefined queries over a directory of input tables).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python helpers that run inside tasks are serialized with them, and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
