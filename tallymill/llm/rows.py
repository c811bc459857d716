"""Pack input rows into a struct so their column names cannot collide with an operator's working columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Pack all columns into a struct named ``row`` and add the ``working_columns`` computed from them."""
    return df.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items())
    )


def unpack_with_results(df: DataFrame, *result_columns: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_columns``, replacing any columns with the same name."""
    names = df.schema["row"].dataType.names
    columns = {name.lower(): F.col("row").getField(name).alias(name) for name in names}
    return df.select(
        *(columns | {name.lower(): F.col(name) for name in result_columns}).values()
    )


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def text_variant_hash() -> Column:
    """Return a hash that distinguishes rows with the same ``doc_id`` but different text."""
    return F.xxhash64(text_or_empty()).alias("variant")
