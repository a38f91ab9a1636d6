"""Cohort selection, outcome rates and regression-discontinuity estimation on Spark.

Python code that runs inside Spark tasks (the small NumPy solves behind
grouped pandas functions) is shipped with the task itself: the package is
registered for by-value pickling, so executors need no installed copy.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
