"""Text operators for preparing language-model training corpora.

Functions of this package travel to Python workers by value, so executors need numpy and
pyarrow but no installed copy of the package.
"""

import sys

from gridcast.session import ship_by_value

ship_by_value(sys.modules[__name__])
