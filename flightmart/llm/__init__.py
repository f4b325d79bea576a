"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Unless
documented otherwise, they follow these conventions:

- Every input row is returned exactly once, with the input columns followed by the result columns.
- A result column replaces an input column of the same name. No other column name is reserved.
- Null text is treated as an empty string, text is never truncated, and an empty input produces an
  empty output.
- A *word* is a run of characters other than space, tab, and the ASCII line and page breaks.

Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
