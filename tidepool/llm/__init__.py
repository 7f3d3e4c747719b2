"""Operators that prepare text for training language models, each usable on its own.

Every module holds one operator with a general interface (DataFrames in, DataFrames
out) and one ready-made job ``(spark, data_dir) -> DataFrame`` over the ``documents``
or ``pages`` table.
"""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with the job, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
