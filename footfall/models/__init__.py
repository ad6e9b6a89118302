"""Load forecasting, model validation, and clustering of pauses and visitors."""

import sys

from pyspark import cloudpickle

# Some of these modules run on executors. Pickle them by value so their code ships with each task
# and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
