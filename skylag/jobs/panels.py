"""Bar chart definitions, combined into one long-format report table for any plotting tool."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.columns import all_not_null, ascending
from skylag.operators.ranking import add_row_number


@dataclass(frozen=True)
class Panel:
    """A bar chart showing the mean ``value`` per ``category`` of an ``analysis``.

    Bars are sorted by the numeric ``order_by`` column, if set, and then by category. Rows with a
    null category or value are dropped.
    """

    title: str
    analysis: DataFrame
    category: str
    value: str
    order_by: str | None = None


def build_report_table(panels: Sequence[Panel]) -> DataFrame:
    """Return one row per bar: ``panel``, ``title``, ``position``, ``category`` and ``value``."""
    panel_dfs = [
        _build_panel_rows(number, panel) for number, panel in enumerate(panels, start=1)
    ]
    bars_df = (
        reduce(DataFrame.union, panel_dfs)
        .filter(all_not_null("category", "value"))
        .groupBy("panel", "title", "category")
        .agg(F.avg("value").alias("value"), F.min("order_by").alias("order_by"))
    )
    ranked_df = add_row_number(
        bars_df, ascending("order_by", "category"), within=["panel", "title"]
    )
    return ranked_df.drop("order_by").orderBy("panel", "position")


def _build_panel_rows(panel_number: int, panel: Panel) -> DataFrame:
    order_by = F.col(panel.order_by) if panel.order_by else F.lit(0)
    return panel.analysis.select(
        F.lit(panel_number).alias("panel"),
        F.lit(panel.title).alias("title"),
        F.col(panel.category).alias("category"),
        F.col(panel.value).alias("value"),
        order_by.cast("double").alias("order_by"),
    )
