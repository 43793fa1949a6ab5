import sys

from pyspark import cloudpickle

# Pickle by value: stores defined in tests run on workers that may be unable to import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
