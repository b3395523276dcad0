"""Corpus preparation for language model training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Task code is pickled by value and shipped with each job, so
executors need numpy, pandas, pyarrow, xxhash and regex, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
