"""Distributed decision trees and random forests for binary classification.

Spark ML's trees support neither random thresholds nor a minimum node size for splitting, and they
fit one model at a time, which rules them out for a search over thousands of fits. This package
follows PLANET (Panda et al., VLDB 2009) instead: one pass over the rows splits the large nodes of
all trees, using histograms aggregated across the cluster. Each small node's rows are sent to a
task, which builds the remaining subtree locally.

``sample`` bins the rows, ``crown`` and ``growth`` implement the two training phases, ``voting``
predicts with stored trees, and ``forest`` and ``validation`` build on those. The other modules run
inside the tasks.

Every random choice is a hash of the seed, the tree and the row or node. A model is therefore
independent of row order, partitioning, task retries and where a node was split.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
