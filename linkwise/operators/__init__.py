"""DataFrame-to-DataFrame operators of the review-graph workload.

Functions that run inside tasks are shipped with the job, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
