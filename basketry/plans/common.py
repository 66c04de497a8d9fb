"""Parameters shared by the jobs."""

from __future__ import annotations

# The library job's support, whatever the number of baskets.  It must stand for two baskets or
# more: at a minimum count of one, every subset of every basket is frequent.
LIBRARY_SUPPORT = 0.0001
LIBRARY_CONFIDENCE = 0.05

PAIR_SUPPORT = 0.0002
PAIR_CONFIDENCE = 0.05
TREE_SUPPORT = 0.0007
TREE_CONFIDENCE = 0.1
