"""ETL pipelines that turn raw exports of public event requests into validated, searchable tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
