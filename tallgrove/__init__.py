"""Machine-learning and retrieval jobs for large tables and streams, built on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the few Python helpers used inside tasks are serialized with them.
# Executors then need NumPy and Arrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
