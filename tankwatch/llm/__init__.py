"""Operators that prepare text, web pages and vectors for training language models.

The Python parts of these operators run inside Spark tasks. Their code is sent
along with the job, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
