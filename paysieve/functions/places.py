"""Place name normalization."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from paysieve.schemas import STRING


def town(location: Column) -> Column:
    """Normalize a location across senders: convert to NFC, lowercase and trim spaces.

    Spark has no Unicode normalization, so this runs in a pandas UDF, once per distinct name in
    each batch.
    """

    @F.pandas_udf(STRING)
    def normalize(names: pd.Series) -> pd.Series:
        normalized_by_name = {
            name: unicodedata.normalize("NFC", name).lower().strip(" ")
            for name in set(names.dropna())
        }
        return names.map(normalized_by_name.get)

    return normalize(location)
