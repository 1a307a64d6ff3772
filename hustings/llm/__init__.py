"""Text corpus preparation for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator states otherwise:

* Null text is treated as empty, and empty input produces empty output.
* Documents are keyed by id and text together, so ids may be null or duplicated.
  Null ids sort last.
* Extra columns of any type pass through. An added column overwrites one with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
