"""Operators that prepare a text corpus for language-model training.

Operators read only the specified columns, so extra input columns never collide with internal ones. Ids are integers.
Null text is treated as empty. Rows with the same id and text are duplicates of one document; rows that differ in
either are distinct documents, even when the id is null. Empty input produces an empty result.

Texts are never truncated. Each text is processed by a single task, so task memory grows with the longest text.

Two session settings are modified. Arrow batches are capped at 2 MB from first use onward, unless the session already
sets a limit, and early shuffle file cleanup is enabled while any step is being materialized.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
