"""Movie recommendation jobs on PySpark: loading, statistics, models, similarity and streaming recommendations."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
