"""Jobs that turn raw text into training data for language models.

Each module holds one operator (DataFrame in, DataFrame out) and, at its
end, the ready-to-run job over a folder of tables.  Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Task code travels with its job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
