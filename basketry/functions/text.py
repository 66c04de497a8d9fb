"""Text expressions for catalogue names."""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC form (composed accents).  Spark SQL has no normalisation function."""
    return names.str.normalize("NFC")


def clean_name(name: str | Column) -> Column:
    """NFC form with outer white space removed and inner runs made one space; case kept."""
    col = F.col(name) if isinstance(name, str) else name
    squeezed = F.regexp_replace(nfc(col), r"(?U)\s+", " ")
    return F.regexp_replace(squeezed, r"^ | $", "")


# Ship this module's task code with the tasks, so executors need only pandas,
# not this package, on their Python path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
