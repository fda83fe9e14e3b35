"""Preparing text for language-model training: filters, deduplication, mixing, formatting and token output.

Every operator takes and returns DataFrames; each module also holds the job
that applies its operator to the tables of a folder.  Python that runs in
tasks is shipped by value, so executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
