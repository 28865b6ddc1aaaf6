"""Operators that prepare text for training language models.

Each module holds one operator with its own DataFrame interface, and one job
taking ``(spark, folder_of_input_tables)`` that applies it to a whole table.
Every operator accepts null and empty texts, repeated rows, empty tables and
extra columns; its docstring states what each of them gives.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the plan, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
