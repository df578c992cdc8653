"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface; ``queries`` applies
the operators to whole tables. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Executors need not have this package installed: its functions travel with their tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
