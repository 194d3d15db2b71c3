"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator for any DataFrame and one job of
``(spark, data_dir)`` that applies it to a whole table.
"""

import sys

from soakwin.session import ship_by_value

ship_by_value(sys.modules[__name__])  # and with it all modules of the package
