"""Text preprocessing operators for language model training. See README.md in this folder for details.

Spark handles partitioning, joins and aggregation; numpy and Arrow process bounded batches within each task.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only its dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
