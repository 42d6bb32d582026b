"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- it returns one row per input row and adds its output columns, overwriting any input column of the same name;
- null text is treated as empty, text is never truncated, and empty input produces empty output;
- duplicate rows with the same id and text are treated as one document and all receive the same result;
- rows with a null id are never compared with other rows.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
