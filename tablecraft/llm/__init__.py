"""Training data preparation for language models: filtering, deduplication, mixing and packing.

Document operators read the ``doc_id`` and ``text`` columns and handle edge cases consistently:

- Null text is treated as empty. Text is never truncated, regardless of length.
- A null ``doc_id`` is a valid ID, but ranks last when breaking ties.
- Rows with the same ``doc_id`` and text are duplicates. Each operator documents how it treats them.
- Other columns are ignored or passed through unchanged, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
