"""Text corpus preprocessing for language-model training. Not imported by the rest of the library.

Documents are rows with ``doc_id`` and ``text`` columns. Every row counts as a document, even if
its id is null or duplicated, and null text is treated as an empty string. Operators that filter or
annotate rows pass all other columns through, overwriting any that share an output column's name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
