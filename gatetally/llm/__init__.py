"""Text corpus preparation for language-model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with ``doc_id``, ``text`` and, where needed, ``source`` columns.
Unless an operator documents otherwise:

- NULL text is treated as an empty string, and text is never truncated.
- Each row is a separate document, even if it duplicates another row or its ``doc_id``.
- A NULL ``doc_id`` sorts last. Ties on ``doc_id`` are broken by input order.
- A NULL ``source`` is treated as its own source.
- Other columns are never read, regardless of their names. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Most operators scan their input more than once, so prefer a materialized table to a DataFrame with a long lineage.
"""

from pyspark import cloudpickle

import gatetally

# Pickle this package by value so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(gatetally)
