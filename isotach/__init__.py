"""Weather-station analytics on Spark: from directory listings to monthly means and maps."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
