"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

They share these conventions:

- Column names are passed as parameters, and extra input columns never conflict. An operator that adds a column
  overwrites any input column of the same name.
- An empty input returns an empty result with the usual schema.
- Intermediate results are stored as reliable checkpoints or tables under ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
