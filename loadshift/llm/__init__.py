"""Operators that prepare text corpora for training language models.

Each operator reads only the columns listed in its docstring, so extra columns never collide with internal ones.
Operators that compare documents identify them by ``doc_id``; see :func:`.corpus.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
