"""Text preprocessing for LLM training: extraction, filtering, deduplication, redaction and tokenization.

Operators take DataFrames and read only their documented columns, so other input columns never cause
name collisions. ``queries`` binds each operator to the tables in a corpus directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
