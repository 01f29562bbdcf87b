"""Text corpus preprocessing for language-model training.

Operators take a DataFrame with `text` and, where documents are compared or ordered, an integer
`doc_id`. See `README.md` in this directory for the list of operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need its dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
