"""The one way in which value-by-value Python helpers are run: over Arrow batches."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def map_rows_with_udf(
    function: Callable, result_type: str, *arguments: Column | str
) -> Column:
    """Call ``function`` with each row's ``arguments``, nulls included. Structs are returned as tuples."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(column.to_pylist() for column in columns))), arrow_type
        )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, spark_type)(*arguments)
