"""Text corpus preprocessing for language model training.

Operators take a ``docs`` DataFrame with ``doc_id`` and ``text`` columns. Unless noted otherwise:

- null text is treated as empty, and long texts are never truncated;
- each input row produces its own result, even if it is a duplicate or has a null id;
- empty input produces an empty result with the usual schema;
- other columns pass through regardless of name, unless an output column has the same name and
  overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
