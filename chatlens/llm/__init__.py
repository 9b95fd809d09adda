"""Operators that turn a raw text corpus into training data for language models.

They read documents as ``doc_id bigint, text string`` and ignore or pass through any other column, regardless of
its name. Null text is treated as empty unless documented otherwise, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need dependencies such as NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
