"""Corpus preprocessing for language model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package. Its code is pickled by value and shipped with each task, so it
doesn't need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
