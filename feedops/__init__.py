"""Keep local mirrors of published data feeds up to date and report on them with Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run inside tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
