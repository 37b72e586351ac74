"""Text preprocessing for language-model training: filtering, deduplication, mixing and encoding.

Operators take documents as a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless an
operator documents otherwise:

* Null text is treated as empty, and text is never truncated, regardless of length.
* A document is identified by its id and its text. A null id is therefore a valid id, rows with
  the same id but different text are distinct documents, and duplicate rows are a single document
  and all receive the same result.
* Other columns are never read, so their names cannot collide. Reports return only their own
  columns; functions that drop or repeat documents preserve the input columns exactly.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
