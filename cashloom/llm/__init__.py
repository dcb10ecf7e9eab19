"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its operators take documents as a DataFrame
with the columns ``doc_id`` and ``text``, and follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Empty input produces an empty result.
* Other columns are ignored, regardless of name. Operators that filter or rewrite documents pass
  them through unchanged.

Each operator documents how it handles null ids and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle the code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
