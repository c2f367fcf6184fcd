"""Operators that turn a text corpus into training data for language models.

All operators handle edge cases as follows, subject to any additional rules in their docstrings:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- Each input row produces one output row, so duplicates are preserved and empty input produces empty output.
- Other columns pass through unchanged, including nulls. An output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
