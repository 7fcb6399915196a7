"""Monthly trade flows derived from reported year-to-date totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, struct

from tradeloom.functions.numbers import money_sum
from tradeloom.functions.text import is_not_in, normalize_label, product_code
from tradeloom.operators.ordered import with_previous
from tradeloom.operators.skew import Transform, apply_with_single_shuffle
from tradeloom.schemas import MONEY, MONEY_SUM
from tradeloom.vocabulary import EXCLUDED_LABELS, MISCELLANEOUS_LABEL

EXPORT_VALUE = "export_value_th_dol_usa"
IMPORT_VALUE = "import_value_th_dol_usa"

IS_COUNTRY_LINE = "group_label IS NULL AND product_name IS NULL"
IS_PRODUCT_LINE = "group_label IS NOT NULL AND product_name IS NOT NULL"

# A month can be reported more than once. These columns sort its rows deterministically, with the latest last.
REPORT_VERSION_COLUMNS = ["source_file", EXPORT_VALUE, IMPORT_VALUE]

PRODUCT_SERIES_KEYS = ["group_label", "product_name", "year"]

# Maps each flow column in the monthly-grain tables to the running total it is derived from.
RUNNING_TOTALS = {"exports": "export_runtotal", "imports": "import_runtotal"}

_FLOW_COLUMNS = [
    f"{EXPORT_VALUE} AS {EXPORT_VALUE}_runtotal",
    f"{IMPORT_VALUE} AS {IMPORT_VALUE}_runtotal",
    "year",
    "period",
    "date",
    f"CAST({EXPORT_VALUE} - coalesce(previous.{EXPORT_VALUE}, 0) AS {MONEY}) AS export_value_month",
    f"CAST({IMPORT_VALUE} - coalesce(previous.{IMPORT_VALUE}, 0) AS {MONEY}) AS import_value_month",
]


def filter_by_year(df: DataFrame, year: int | None) -> DataFrame:
    """Return the rows for ``year``, or all rows if it is None."""
    return df if year is None else df.filter(col("year") == year)


def with_previous_totals(lines: DataFrame, series_keys: Sequence[str]) -> DataFrame:
    """Select the running-total series columns and add the preceding row's totals as a ``previous`` struct.

    A country's product rows repeat the same label and source file names, so they are co-located in the shuffle.
    """
    projected = lines.select(*series_keys, "period", "date", *REPORT_VERSION_COLUMNS)
    country_keys = (
        [key for key in series_keys if key != "product_name"]
        if "product_name" in series_keys
        else []
    )
    totals = struct(EXPORT_VALUE, IMPORT_VALUE)
    return with_previous(
        projected,
        series_keys,
        ["period", *REPORT_VERSION_COLUMNS],
        totals,
        "previous",
        together=country_keys,
    )


def compute_monthly_deltas(lines: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Compute the differences between consecutive running totals, partitioned by ``label_cols`` and year.

    The previous row is used even across gaps in the months, and a missing or null total counts as 0. A downward
    revision therefore produces a negative delta, and a series' deltas always sum to its last total.
    """
    # Sorting the window by year first avoids another sort when writing a table partitioned by year.
    return with_previous_totals(lines, ["year", *label_cols]).selectExpr(
        *label_cols, *_FLOW_COLUMNS
    )


def country_flows(trade_raw: DataFrame, year: int | None = None) -> DataFrame:
    """Compute monthly exports and imports for every country line, including the source files' total rows."""
    lines = (
        filter_by_year(trade_raw, year)
        .filter(IS_COUNTRY_LINE)
        .filter(col("name_complex") != MISCELLANEOUS_LABEL)
    )
    return compute_monthly_deltas(
        lines.withColumnRenamed("name_complex", "country"), ["country"]
    )


def compute_product_flows(trade_raw: DataFrame, year: int | None = None) -> DataFrame:
    """Compute monthly exports and imports for every product line, with its normalized name and two-digit code.

    Series are keyed by the raw label, so a spelling change starts a new one. :func:`compute_flows_by_code` avoids this.
    """
    flows = compute_monthly_deltas(
        filter_by_year(trade_raw, year).filter(IS_PRODUCT_LINE),
        ["group_label", "product_name"],
    )
    return flows.select(
        "group_label",
        normalize_label("product_name").alias("product_name"),
        product_code("product_name").alias("product_id"),
        *flows.columns[2:],
    )


def filter_partner_product_lines(
    trade_raw: DataFrame, excluded: Sequence[str] = EXCLUDED_LABELS
) -> DataFrame:
    """Return the product lines for trading partners, dropping those under totals or other excluded labels."""
    return trade_raw.filter(IS_PRODUCT_LINE).filter(is_not_in("group_label", excluded))


def get_latest_per_series(product_lines: DataFrame) -> DataFrame:
    """Return each product series' ``last`` period, file and export total. Its monthly exports sum to that total."""
    latest = F.max(struct("period", "source_file", EXPORT_VALUE))
    return product_lines.groupBy(*PRODUCT_SERIES_KEYS).agg(latest.alias("last"))


def _transform_totals_by_code(trade_raw: DataFrame, transform: Transform) -> DataFrame:
    """Apply ``transform`` to the year-to-date totals per country, code and month, using each line's latest report."""
    group_keys = ["country", "product_id"]

    def aggregate_and_transform(lines: DataFrame) -> DataFrame:
        latest_report = F.max(struct(*REPORT_VERSION_COLUMNS, "year")).alias("line")
        return transform(
            lines.groupBy(*group_keys, "period", "product_name")
            .agg(latest_report)
            .groupBy(*group_keys, "line.year", "period")
            .agg(
                money_sum(f"line.{EXPORT_VALUE}").alias("export_runtotal"),
                money_sum(f"line.{IMPORT_VALUE}").alias("import_runtotal"),
            )
        )

    product_lines = filter_partner_product_lines(trade_raw).withColumn(
        "product_id", product_code("product_name")
    )
    return apply_with_single_shuffle(
        product_lines.withColumnRenamed("group_label", "country"),
        group_keys,
        aggregate_and_transform,
    )


def compute_flows_by_code(trade_raw: DataFrame) -> DataFrame:
    """Compute monthly flows per country and product code, unaffected by spelling changes or reloaded files."""
    window = Window.partitionBy("country", "product_id", "year").orderBy("period")
    flow_exprs = {
        flow_col: (col(total_col) - lag(total_col, default=0).over(window)).cast(
            MONEY_SUM
        )
        for flow_col, total_col in RUNNING_TOTALS.items()
    }
    return _transform_totals_by_code(
        trade_raw, lambda totals: totals.withColumns(flow_exprs)
    )


def compute_yearly_flows_by_code(trade_raw: DataFrame) -> DataFrame:
    """Compute yearly sums of :func:`compute_flows_by_code` from each year's last totals, which avoids a window."""
    last_totals = [
        max_by(total_col, "period").alias(flow_col)
        for flow_col, total_col in RUNNING_TOTALS.items()
    ]
    return _transform_totals_by_code(
        trade_raw,
        lambda totals: totals.groupBy("country", "product_id", "year").agg(
            *last_totals
        ),
    )
