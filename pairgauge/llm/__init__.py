"""Corpus preparation for language model training: deduplication, selection and tokenization.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns and handles edge
cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id are dropped. Rows that share an id are deterministically deduplicated to a
  single row.
- Extra columns are passed through, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
