"""Corpus preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents with a string column ``text`` and, where a row identifier
is needed, an integer column ``doc_id``. Unless documented otherwise:

* Operators preserve all input rows and columns and add their output columns. An input column with
  the same name as an output column is overwritten. No other column names are reserved.
* Null text is treated as an empty string, and text is never truncated.
* Duplicate rows are preserved, and empty input returns an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
