"""Name comparison used by the reports.

Department and job names group and sort ignoring case and accents while
trailing spaces still count; the label shown for a group is its binary-smallest
spelling.  Spark's ``UNICODE_CI_AI`` collation has exactly that equality.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAME_COLLATION = "UNICODE_CI_AI"


def name_key(name: Column) -> Column:
    """Grouping and sort key for a name: equal up to case and accents."""
    return F.collate(name, NAME_COLLATION)
