"""Filters and aggregations for the sales report."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc_nulls_last, explode, lit, trunc, when

from millrace.operators.ordering import add_row_numbers


@dataclass(frozen=True)
class Selection:
    """A report filter of SQL LIKE patterns, where ``%`` matches any text and ``_`` one character."""

    category: str = "%"
    year: str = "%"

    def matches(self, category: Column, timestamp: Column) -> Column:
        """Build the predicate for a category and a date or local timestamp. Nulls never match."""
        condition = _like(category, self.category) & _like(
            F.year(timestamp).cast("string"), self.year
        )
        if len(self.year) == 4 and self.year.isascii() and self.year.isdigit():
            # Repeat the year filter as a range predicate so Parquet can prune row groups.
            year_start = lit(f"{self.year}-01-01").cast("timestamp_ntz")
            year_end = lit(f"{self.year}-12-31 23:59:59.999999").cast("timestamp_ntz")
            condition &= timestamp.between(year_start, year_end)
        return condition


def _like(text: Column, pattern: str) -> Column:
    return text.like(pattern.replace("\\", "\\\\"))


def filter_like(orders: DataFrame, filters: Sequence[Selection]) -> DataFrame:
    """Return the orders that match at least one filter."""
    category = col("category")
    timestamp = col("order_datetime")
    return orders.filter(
        reduce(
            or_, [sales_filter.matches(category, timestamp) for sales_filter in filters]
        )
    )


def monthly_sales(
    orders: DataFrame, filters: Sequence[Selection] = (Selection(),)
) -> DataFrame:
    """Compute exact sales per month and category for each filter in a single pass over the orders.

    ``selection`` is the filter's 1-based index. ``position`` ranks each filter's rows by sales
    descending, then by month and category.
    """
    month = trunc(col("order_datetime").cast("date"), "month").alias("month")
    totals = (
        filter_like(orders, filters)
        .groupBy(month, "category")
        .agg(F.sum("sales").alias("sales_usd"))
    )
    matching_indices = [
        when(sales_filter.matches(col("category"), col("month")), index)
        for index, sales_filter in enumerate(filters, start=1)
    ]
    exploded = totals.select(explode(array(*matching_indices)).alias("selection"), "*")
    order = [desc_nulls_last("sales_usd"), "month", "category"]
    return add_row_numbers(exploded.dropna(subset="selection"), ["selection"], order)
