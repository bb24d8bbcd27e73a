"""Text preprocessing for LLM training: extraction, filtering, deduplication, scoring, mixing and formatting.

Nothing else in the library imports this package. Its operators share these conventions:

- Null text is treated as empty. Text is never truncated, whatever its length.
- Operators that annotate rows preserve every input row and column, including duplicate rows, and append their output
  columns. An input column with the same name as an output column is replaced; no other names can collide.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
