"""Schemas of the raw input tables. ``permno`` identifies a stock."""

from rankfold.settings import CHARACTERISTICS

MONTHLY_PRICES_SCHEMA = (
    "record_id bigint, permno bigint, trade_date date, ret double, retx double, prc double, "
    "shrout double, vol double, loaded_at timestamp_ntz"
)
LISTING_HISTORY_SCHEMA = "permno bigint, namedt date, nameendt date, shrcd int, exchcd int, siccd int, comnam string"
CHARACTERISTIC_LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
SIGNAL_VALUES_SCHEMA = (
    "record_id bigint, signal_name string, permno bigint, yyyymm int, raw_value string, "
    "loaded_at timestamp_ntz"
)
SIGNAL_CROSSWALK_SCHEMA = "feature string, signal_name string"
FORECASTS_SCHEMA = "model_name string, permno bigint, month_end date, me double, ret_excess double, y_pred double"
FOLD_IMPORTANCES_SCHEMA = (
    "model_name string, test_year int, feature string, importance double"
)
MARKET_FACTORS_SCHEMA = "yyyymm int, mkt_rf double, smb double, hml double, rf double"
RECESSIONS_SCHEMA = "start_date date, end_date date"

# Vendors may omit some of these columns, and their names may differ in case or surrounding whitespace.
STOCK_CHARACTERISTICS_SCHEMA = ", ".join(
    [
        "permno bigint",
        "yyyymm int",
        *(f"{name} double" for name in CHARACTERISTICS),
        "sic2 int",
    ]
)
MACRO_SERIES_SCHEMA = (
    "month_start date, month date, date date, dp double, ep double, bm double, ntis double, tbl double, "
    "lty double, aaa double, baa double, tms double, dfy double, svar double"
)
