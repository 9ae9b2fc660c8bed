"""Text preprocessing operators for language model training.

Each operator reads only its documented input columns, so extra columns cannot cause name
collisions. Null text is treated as an empty string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
