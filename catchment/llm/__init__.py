"""Operators that prepare a text corpus for training language models.

All operators follow these conventions:

- Every input row and column is preserved, including duplicate rows, and output columns are added.
  An input column with the same name as an output column is overwritten; no other name is reserved.
- Null text is treated as an empty string, and text is never truncated.
- An empty input produces an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so an executor failure only requires
  rerunning its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
