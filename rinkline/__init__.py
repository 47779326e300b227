"""Total-goals forecasting for ice hockey leagues, as Spark jobs over all teams and pairs at once."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
