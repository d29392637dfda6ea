"""Text helpers: splitting that keeps empty pieces and joining that skips NULLs."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_empty(text: Column, separator: str) -> Column:
    """Split at every occurrence of the literal ``separator``, keeping empty and trailing pieces.

    ``'a  b '`` split at a space gives ``['a', '', 'b', '']``. No quoting is recognised.
    """
    return F.split(text, re.escape(separator), -1)


def join_present(separator: str, *cols: Column | str) -> Column:
    """Join values with ``separator``, skipping NULLs; never NULL itself (all NULL gives ``''``)."""
    return F.concat_ws(separator, *cols)
