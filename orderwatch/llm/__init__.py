"""Prepare text corpora for training language models: fingerprint, deduplicate, filter, score, encode and pack.

The operators take a DataFrame with a ``text`` column. Those that compare or link rows also need an integer
``doc_id``. Unless documented otherwise, all operators follow these rules:

- Null text is treated as an empty string. Texts are never truncated.
- Every input row, including duplicates, produces an output row, and empty input produces empty output.
- Other columns are passed through and may be null. A column with the same name as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value, so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
