"""Text corpus preprocessing for language model training: filtering, deduplication and encoding.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

* null text is treated as empty, and operators that rewrite text leave it null;
* texts are never truncated, and empty input gives empty output;
* every input row gets its own result, and rows with the same id and text get the same result;
* the first occurrence of a duplicate is chosen by lowest id, then earliest position in the text.
  Texts that share an id are ordered by hash. Rows with a null id are excluded from comparisons;
* operators that return documents pass extra columns through, overwriting any that share a name
  with an output column. Other operators ignore extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code ships with each task and executors need not install this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
