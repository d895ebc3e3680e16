"""Operators that prepare a text corpus for training language models.

Documents are passed as DataFrames with `doc_id` and `text` columns. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
