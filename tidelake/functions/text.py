"""Text normalisation that Spark has no built-in for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def nfc_form(names: pd.Series) -> pd.Series:
    """Unicode NFC, outer spaces and tabs removed, lower-cased; null stays null.

    Arrow-batched; callers apply it to distinct values, not to every event row.
    """
    return names.map(
        lambda s: None if s is None else unicodedata.normalize("NFC", s).strip(" \t").lower(),
        na_action="ignore",
    )
