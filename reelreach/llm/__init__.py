"""Text corpus preparation for language model training.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Operators that add columns
preserve every row, overwrite any input column of the same name and pass other columns through unchanged.
Texts are never truncated, and empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
