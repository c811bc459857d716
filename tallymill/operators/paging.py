"""Paginate ordered rows and nest each page's rows into an array."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.operators.ordering import with_group_row_number, with_global_row_number

DEFAULT_PAGE_SIZE = 10


def paginate(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Add each row's one-based ``page`` in its group and ``position`` on that page, and the group size as ``total``."""
    _require_positive(size=size)
    numbered_df = with_group_row_number(df, group_by, order_by, "_place", "total")
    page = F.expr(f"_place DIV {size} + 1")
    position = F.expr(f"int(_place % {size} + 1)")
    return numbered_df.select(
        *df.columns, page.alias("page"), position.alias("position"), "total"
    )


def build_page_records(
    paginated_df: DataFrame,
    group_by: Sequence[str],
    item: Column,
    size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Aggregate `paginate` output into one record per page: ``page``, ``size``, ``total`` and its items as ``data``.

    This nests groups of any size without building an array longer than one page.
    """
    records = paginated_df.groupBy(*group_by, "page", "total").agg(
        _collect_sorted(item, "position").alias("data")
    )
    return records.select(*group_by, "page", F.lit(size).alias("size"), "total", "data")


def get_page(
    df: DataFrame, order_by: Sequence[str], page: int = 1, size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return one record with ``page``, ``size``, ``total`` and ``data``. Past the last page, ``data`` is empty."""
    _require_positive(page=page, size=size)
    is_on_page = F.col("_place").between((page - 1) * size, page * size - 1)
    return with_global_row_number(df, order_by, "_place").agg(
        F.lit(page).cast("long").alias("page"),
        F.lit(size).alias("size"),
        F.count("*").alias("total"),
        _collect_sorted(F.struct(*df.columns), "_place", is_on_page).alias("data"),
    )


def _collect_sorted(
    item: Column, order_col: str, condition: Column | None = None
) -> Column:
    entry = F.struct(order_col, item.alias("item"))
    return F.sort_array(
        F.collect_list(entry if condition is None else F.when(condition, entry))
    )["item"]


def _require_positive(**values: int) -> None:
    for name, value in values.items():
        if not isinstance(value, int) or value < 1:
            raise ValueError(
                f"{name} must be a whole number of at least 1, not {value!r}"
            )
