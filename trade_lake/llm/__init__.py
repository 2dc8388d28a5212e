"""Text preprocessing for language model training: extraction, filtering, deduplication, encoding and sharding.

Code that runs in Python workers is pickled by value, so executors only need numpy, pandas,
pyarrow and regex installed, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
