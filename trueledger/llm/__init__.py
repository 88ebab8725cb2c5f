"""Operations of a training-data pipeline over tables of documents, pages and vectors.

Each module holds one operation as functions of DataFrames or columns, and a ``*_query``
function that applies it to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors whole; these need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
