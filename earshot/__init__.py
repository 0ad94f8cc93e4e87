"""Earshot: social listening on Apache Spark.

``functions`` builds column expressions, ``operators`` transforms DataFrames, ``sources`` reads and writes storage,
``plans`` and ``streaming`` contain the restartable jobs, ``models`` trains models on the posts, and ``queries`` runs
any of these on a directory of collected tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
