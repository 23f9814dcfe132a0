"""Text preprocessing for LLM training: extraction, filtering, deduplication, mixing and packing.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Other columns
are ignored regardless of their names. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
