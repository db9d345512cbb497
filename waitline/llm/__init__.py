"""Operators that prepare text and embedding tables for training language models.

Each module holds one operator over DataFrames; :mod:`waitline.llm.jobs` binds
them to a folder of Parquet tables.  Functions that run on executors are sent
by value, so a cluster needs no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
