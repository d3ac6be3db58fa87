"""Default study parameters and the Spark settings that limit task and broadcast sizes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class DateWindow:
    """A date range with inclusive start and end dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The window ends ({self.end}) before it starts ({self.start})"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> DateWindow:
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def including(self, *others: DateWindow) -> DateWindow:
        """Return the smallest window that covers this window and ``others``."""
        windows = (self, *others)
        return DateWindow(
            min(window.start for window in windows),
            max(window.end for window in windows),
        )

    def months_earlier(self, months: int) -> DateWindow:
        """Return this window shifted back by ``months`` and expanded to whole calendar months."""

        def get_month_start(day: date, months_back: int) -> date:
            year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
            return date(year, month + 1, 1)

        return DateWindow(
            get_month_start(self.start, months),
            get_month_start(self.end, months - 1) - timedelta(days=1),
        )

    @property
    def label(self) -> str:
        """The name under which a sample period's outputs are stored, such as ``1971_2016``."""
        return f"{self.start.year}_{self.end.year}"


STUDY_WINDOW = DateWindow.parse("1971-01-01", "2025-12-31")
EARLY_WINDOW = DateWindow.parse("1971-01-01", "2016-12-31")
MACRO_WINDOW = DateWindow.parse("1960-01-01", "2025-12-31")
# Months sourced from the second vendor. All earlier months come from the first vendor.
SIGNAL_WINDOW = DateWindow.parse("2017-01-01", "2024-12-31")

# The investable universe: common shares listed on the main exchange.
EXCHANGE_CODES = (1,)
SHARE_CODES = (10, 11)

# Firm characteristics, in the column order of the first vendor's table.
CHARACTERISTICS = (
    "mvel1",
    "beta",
    "betasq",
    "mom1m",
    "mom6m",
    "mom12m",
    "indmom",
    "retvol",
    "ill",
    "turn",
    "bm",
    "bm_ia",
    "ep",
    "sp",
    "dy",
    "lev",
    "agr",
    "acc",
    "absacc",
    "currat",
    "roaq",
    "nincr",
    "convind",
    "realestate",
)

# Macroeconomic predictors, in feature list order.
MACRO_SERIES = ("dp", "ep", "bm", "ntis", "tbl", "tms", "dfy", "svar")

# Market, size and value factors used in the alpha regressions.
THREE_FACTORS = ("mkt_rf", "smb", "hml")

MIN_STOCKS_PER_MONTH = 5
MONTHS_PER_YEAR = 12
DECILES = 10

TASK_ROWS_SETTING = "spark.rankfold.maxRowsPerTask"
BROADCAST_ROWS_SETTING = "spark.rankfold.maxBroadcastRows"


def max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group in a single task. Larger groups are split."""
    return int(spark.conf.get(TASK_ROWS_SETTING, "250000"))


def max_task_values(spark: SparkSession) -> int:
    """Return the per-task limit in scalar values, assuming a row is about the size of eight values."""
    return 8 * max_task_rows(spark)


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the row limit for broadcasting a per-group aggregate. Larger aggregates are shuffled."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, "2000000"))


def max_broadcast_numbers(spark: SparkSession) -> int:
    """Return the broadcast limit in raw doubles, assuming a row is about the size of ten doubles."""
    return 10 * max_broadcast_rows(spark)
