"""Corpus preprocessing for language model training: filtering, deduplication, scanning, tokenization and sharding.

A corpus is a DataFrame with a long `doc_id` and a string `text`. Unless documented otherwise, every operator
returns one row per input row and handles edge cases as follows:

- Null text is treated as an empty string, and empty input produces an empty result.
- Rows with the same ID and text are one document, and each row receives that document's result. Rows that share
  only the ID are distinct documents. A null ID is valid and sorts last.
- Other columns never affect results. Operators that pass them through overwrite any with an output column's name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need the numeric libraries installed, but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
