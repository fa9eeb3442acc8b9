"""Operators that prepare text for training language models: extraction, privacy, language,
toxicity, duplicates, benchmark leaks, mixing and web archives.

Operators take and return DataFrames; a function that ends in `_job` reads its tables from
a data folder. Code that runs on executors is shipped with its tasks, so workers need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
