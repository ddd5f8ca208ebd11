"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

- Each input row produces one output row. Empty input returns an empty DataFrame with the usual
  output schema.
- Null text is treated as an empty string. A null ``doc_id`` is treated as a regular id, and
  duplicate ids and rows are allowed. Long texts are never truncated.
- Other columns pass through, including nulls. Output columns overwrite those with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
