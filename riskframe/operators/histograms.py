"""Equal-width histograms. All charts share two scans: one for min/max bounds, one for bin counts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    floor,
    least,
    lit,
    nanvl,
    posexplode,
    unix_date,
    when,
    zeroifnull,
)

from riskframe.functions.columns import col
from riskframe.functions.conditions import Threshold
from riskframe.operators.frequencies import count_by
from riskframe.operators.reshaping import create_literal_table


@dataclass(frozen=True)
class Chart:
    """A histogram spec. ``labels`` identify it in the output; rows with a missing ``value`` are excluded."""

    labels: Mapping[str, str]
    value: Column
    n_bins: int

    @classmethod
    def of(cls, source: str | Threshold, n_bins: int) -> "Chart":
        """Create a chart for a column, or for the values of a column that meet a threshold."""
        if isinstance(source, Threshold):
            return cls(
                {"chart": str(source)}, when(source.holds(), col(source.column)), n_bins
            )
        return cls({"chart": source}, col(source), n_bins)


def histograms(
    df: DataFrame,
    charts: Sequence[Chart],
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute the edges, ``n_rows`` and conditional counts of each bin, spanning each chart's min to max.

    Empty bins are included and the last bin contains the maximum. A chart whose values are all equal
    has one bin; a chart without values has none.
    """
    conditions = conditions or {}
    values = [nanvl(chart.value.cast("double"), lit(None)) for chart in charts]
    bounds = df.agg(*(array(F.min(value), F.max(value)) for value in values)).first()

    bins, bin_numbers = [], []
    for chart_no, (chart, value, (low, high)) in enumerate(
        zip(charts, values, bounds, strict=True)
    ):
        if low is None:
            n_bins, offset = 0, lit(0)
        elif low == high:
            n_bins, offset = 1, lit(0)
        else:
            n_bins, offset = chart.n_bins, floor(
                chart.n_bins * (value - low) / (high - low)
            )
        bin_numbers.append(
            when(value.isNotNull(), least(offset + 1, lit(n_bins)).cast("int"))
        )
        for bin_no in range(1, n_bins + 1):
            edges = (
                low + step * (high - low) / n_bins for step in (bin_no - 1, bin_no)
            )
            bins.append((chart_no, *chart.labels.values(), bin_no, *edges))

    binned_df = df.select(
        posexplode(array(*bin_numbers)).alias("chart_no", "bin_no"),
        *(condition.alias(name) for name, condition in conditions.items()),
    )
    counts = count_by(
        binned_df, ["chart_no", "bin_no"], {name: F.col(name) for name in conditions}
    )
    label_fields = ", ".join(f"{name} string" for name in charts[0].labels)
    schema = (
        f"chart_no int, {label_fields}, bin_no int, bin_low double, bin_high double"
    )
    all_bins_df = create_literal_table(df.sparkSession, bins, schema)
    return all_bins_df.join(counts, ["chart_no", "bin_no"], "left").select(
        *all_bins_df.columns[1:],
        *(zeroifnull(name).alias(name) for name in ("n_rows", *conditions)),
    )


def date_histograms(
    df: DataFrame,
    columns: Sequence[str],
    target: str,
    classes: Sequence[str],
    n_bins: int,
) -> DataFrame:
    """Compute a histogram per date column and class, each over its own date range."""
    charts = [
        Chart(
            {"column_name": name, target: value},
            when(col(target) == value, unix_date(col(name))),
            n_bins,
        )
        for name in columns
        for value in classes
    ]
    bin_start = date_from_unix_date(floor("bin_low").cast("int"))
    return histograms(df, charts).select(
        "column_name", target, "bin_no", bin_start.alias("bin_start"), "n_rows"
    )
