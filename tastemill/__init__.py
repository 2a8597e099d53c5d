"""Spark jobs for song recommendation from implicit feedback.

``jobs`` and ``streaming`` contain the runnable jobs. They are built from the DataFrame
``operators``, the readers and writers in ``sources``, the column expressions in ``functions``
and the skew-resistant query patterns in ``plans``.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
