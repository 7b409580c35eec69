"""The report period: anchor date, cutoff day, prior-year window and labels.

The anchor is the latest valid activation date of the main feed.  It is
collected as one scalar so the prior-year window can be written as literal
dates and pushed into the history scan.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from simtally.functions import period_label

# English three-letter month abbreviations used in the period labels.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


@dataclass(frozen=True)
class ReportPeriod:
    """Month-to-date period ending on ``anchor`` and the same days one year earlier."""

    anchor: _dt.date

    @property
    def report_year(self) -> int:
        return self.anchor.year

    @property
    def report_month(self) -> int:
        return self.anchor.month

    @property
    def cutoff_day(self) -> int:
        return self.anchor.day

    @property
    def month_start(self) -> _dt.date:
        return self.anchor.replace(day=1)

    @property
    def prior_start(self) -> _dt.date:
        return _dt.date(self.anchor.year - 1, self.anchor.month, 1)

    @property
    def prior_end(self) -> _dt.date:
        # 29 February compares with 1-28 February of the year before.
        day = 28 if (self.anchor.month == 2 and self.anchor.day == 29) else self.anchor.day
        return _dt.date(self.anchor.year - 1, self.anchor.month, day)

    def _month_text(self, year: int) -> str:
        return f"{MONTH_ABBREVIATIONS[self.anchor.month - 1]}-{year % 100:02d}"

    @property
    def current_month_label(self) -> str:
        return self._month_text(self.anchor.year)

    @property
    def prior_month_label(self) -> str:
        return self._month_text(self.anchor.year - 1)

    @property
    def current_label(self) -> str:
        return period_label(self.current_month_label, self.cutoff_day)

    @property
    def prior_label(self) -> str:
        return period_label(self.prior_month_label, self.cutoff_day)

    @property
    def stamp(self) -> str:
        return self.anchor.strftime("%d.%m.%Y")


def report_anchor(feed_clean: DataFrame, date_col: str = "ga_date") -> ReportPeriod:
    """Period from the latest valid date of the cleaned main feed; an error when there is none."""
    anchor = feed_clean.agg(F.max(date_col)).first()[0]
    if anchor is None:
        raise ValueError("the main feed has no valid activation date; the report period is undefined")
    return ReportPeriod(anchor)


def period_frame(spark: SparkSession, period: ReportPeriod) -> DataFrame:
    """The period as a one-row DataFrame."""
    row = [(
        period.anchor, period.report_year, period.report_month, period.cutoff_day,
        period.prior_start, period.prior_end, period.current_label, period.prior_label,
        period.current_month_label, period.prior_month_label, period.stamp,
    )]
    schema = (
        "anchor date, report_year int, report_month int, cutoff_day int, prior_start date, "
        "prior_end date, current_label string, prior_label string, current_month_label string, "
        "prior_month_label string, stamp string"
    )
    return spark.createDataFrame(row, schema)
