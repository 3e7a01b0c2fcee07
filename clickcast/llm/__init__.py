"""Preparing text for language models: scoring, filtering, de-duplicating, tokenising, packing and sharding.

Each module holds one operator and, below it, the job that applies it to the
tables of a data folder. The package's functions travel with the tasks that
call them, so executors need the libraries it imports but no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
