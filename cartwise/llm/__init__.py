"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames; ``jobs`` applies them to the
corpus tables of a folder.
"""

import cartwise
from pyspark import cloudpickle

# Functions go to the executors with their code, so these need no copy of the package.
cloudpickle.register_pickle_by_value(cartwise)
