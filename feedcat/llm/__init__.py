"""Operators that prepare text corpora for training language models.

Nothing else in the library imports this package. Each module holds one
operator on a table of documents (or vectors); ``queries`` applies them to the
tables of a data folder.

The Python functions that run inside tasks are shipped by value, so executors
need numpy, pyarrow and the tokenizer libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
