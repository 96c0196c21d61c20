"""Text corpus preparation for language model training: filtering, deduplication, tokenisation and archiving.

The operators take DataFrames with an integer ``doc_id`` and a ``text`` column, and share these conventions:

* Null text is treated as an empty string. Texts are always processed in full, regardless of length.
* Empty input produces an empty result with the usual schema.
* Extra input columns are passed through unless the operator documents its own output schema. An input column
  with the same name as an output column is overwritten; no other names are reserved.

Each operator documents how it handles null IDs, duplicate rows and ties.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
