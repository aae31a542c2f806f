"""Text preprocessing for language model training. See this package's ``README.md`` for an overview."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
