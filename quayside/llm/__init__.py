"""Operators that turn raw pages, documents and embeddings into training data for language models.

Unless documented otherwise, an operator returns the input rows with its result columns added. Input columns with
the same name as a result column are overwritten, and all others pass through. IDs are integers and need not be
unique, and null IDs sort last. Null text is treated as an empty string, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
