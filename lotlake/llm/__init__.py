"""Text preprocessing for language model training: filtering, deduplication, scoring and packing.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. Unless otherwise
documented:

- Null text is treated as an empty string, and a null `doc_id` is treated as a regular ID.
- Rows with the same ID and text count as one document, and each row receives its result.
- Empty input produces an empty result with the usual schema.
- Output columns overwrite input columns of the same name. Other input columns are unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
