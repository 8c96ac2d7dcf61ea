"""Text preprocessing for language model training: filtering, deduplication, tokenisation, packing and formatting.

Document operators take a DataFrame with ``doc_id`` (an integer) and ``text``, and follow these conventions:

* Other columns are ignored or passed through unchanged, regardless of their names.
* Null text is treated as an empty string. Texts are processed in full, regardless of length.
* Every row is treated as a document and gets a result, including duplicate rows and null or non-unique ``doc_id``.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with task closures, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
