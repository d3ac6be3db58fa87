"""Build the returns table and the prediction target from the price feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.functions.dates import filter_date_range
from rankfold.functions.names import quote_identifier
from rankfold.operators.blocks import repartition_by_keys
from rankfold.operators.joins import join_monthly, join_valid_listing
from rankfold.operators.versions import keep_latest
from rankfold.plans.market import extract_risk_free_and_market
from rankfold.settings import EXCHANGE_CODES, SHARE_CODES, STUDY_WINDOW, DateWindow
from rankfold.sources import RawTables
from rankfold.storage import StoredTable, Workspace
from rankfold.storage.merge import merge_by_month

QUOTE_KEY = ("permno", "trade_date")
RETURN_COLUMNS = (
    *QUOTE_KEY,
    "ret",
    "retx",
    "prc",
    "shrout",
    "me",
    "vol",
    "shrcd",
    "exchcd",
    "siccd",
    "log_me",
)

ELIGIBLE_LISTING_FILTER = f"exchcd IN ({', '.join(map(str, EXCHANGE_CODES))}) AND shrcd IN ({', '.join(map(str, SHARE_CODES))})"
# A negative price denotes a bid-ask midpoint and is valid; zero and null prices are not.
VALID_PRICE_FILTER = "prc != 0"
VALID_RETURN_FILTER = "ret IS NOT NULL AND me > 0"


def with_market_equity(quotes: DataFrame) -> DataFrame:
    """Replace ``prc`` with its absolute value, and add market equity in millions (``me``) and its log (``log_me``)."""
    return quotes.selectExpr(
        "* EXCEPT (prc)", "abs(prc) AS prc", "abs(prc) * shrout / 1000 AS me"
    ).selectExpr("*", "ln(me) AS log_me")


def extract_returns(
    prices: DataFrame,
    listings: DataFrame,
    window: DateWindow = STUDY_WINDOW,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one row per stock and trading date in the universe, with its ``record_id`` and ``year``.

    Each row is the latest version with a valid price, joined to the latest eligible listing in effect on that
    date. Both sides are deduplicated before the join, so each has at most one row per stock and day, however
    often it was delivered. ``carry`` lists additional price columns to pass through.

    Prices are shuffled once, by stock, into partitions of bounded size that all per-stock operations reuse.
    """
    valid_prices = filter_date_range(prices, window, "trade_date").filter(
        VALID_PRICE_FILTER
    )
    versions = valid_prices.select(
        *QUOTE_KEY, "record_id", "ret", "retx", "prc", "shrout", "vol", *carry
    )
    eligible_listings = (
        listings.filter(ELIGIBLE_LISTING_FILTER)
        .select("permno", "namedt", "nameendt", "shrcd", "exchcd", "siccd")
        .distinct()
    )
    quotes = keep_latest(
        repartition_by_keys(versions, prices.count(), "permno"), QUOTE_KEY, "record_id"
    )
    listed_quotes = join_valid_listing(quotes, eligible_listings)
    return with_market_equity(
        keep_latest(listed_quotes, QUOTE_KEY, "namedt")
    ).selectExpr(*RETURN_COLUMNS, "record_id", *carry, "year(trade_date) AS year")


def extract_returns_from_raw(
    raw: RawTables, window: DateWindow = STUDY_WINDOW
) -> DataFrame:
    """Apply :func:`extract_returns` to the raw price and listing tables."""
    return extract_returns(raw.prices.read(), raw.listings.read(), window)


def store_returns(
    raw: RawTables, workspace: Workspace, window: DateWindow = STUDY_WINDOW
) -> StoredTable:
    """Write the ``returns`` table unless it is up to date for these inputs and window."""
    return workspace.table("returns").write_unless_current(
        {"prices": raw.prices.stamp, "listings": raw.listings.stamp, "window": window},
        lambda: extract_returns_from_raw(raw, window),
        partition_by=["year"],
    )


def upsert_returns(
    table: StoredTable, arrivals: DataFrame, notes: Mapping[str, Any] | None = None
) -> StoredTable:
    """Upsert rows from :func:`extract_returns` into a stored table, keeping the highest ``record_id`` per key.

    The upsert is idempotent and independent of arrival order, so any batch can safely be replayed.
    """
    return merge_by_month(
        table,
        arrivals,
        "trade_date",
        lambda rows: keep_latest(rows, QUOTE_KEY, "record_id"),
        notes,
    )


def upsert_by_arrival_year(
    raw: RawTables, table: StoredTable, first_load_year: int
) -> StoredTable:
    """Upsert the feed in arrival order: an initial load through ``first_load_year``, then yearly batches.

    Each upsert records a fingerprint of the batch's record ids in the table metadata. Later runs process
    only the batches that are new or have gained rows.
    """
    prices = raw.prices.read().selectExpr(
        "*", f"greatest(year(loaded_at), {first_load_year}) AS batch_year"
    )
    fingerprint = F.expr(
        "count(*) || ':' || sum(CAST(xxhash64(record_id) AS decimal(38, 0)))"
    )
    fingerprints = {first_load_year: None} | dict(
        prices.groupBy("batch_year").agg(fingerprint).collect()
    )
    for year in sorted(fingerprints):
        cache_key = [fingerprints[year], raw.listings.stamp]
        if table.exists() and table.notes.get(f"batch {year}") == cache_key:
            continue
        batch = prices.filter(
            f"loaded_at < make_timestamp_ntz({year + 1}, 1, 1, 0, 0, 0)"
        )
        if year > first_load_year:
            batch = batch.filter(
                f"loaded_at >= make_timestamp_ntz({year}, 1, 1, 0, 0, 0)"
            )
        updates_df = extract_returns(batch, raw.listings.read(), carry=["batch_year"])
        upsert_returns(table, updates_df, {f"batch {year}": cache_key})
    return table


def filter_valid_returns(returns: DataFrame) -> DataFrame:
    """Keep rows with a non-null return and positive market equity."""
    return returns.filter(VALID_RETURN_FILTER)


def get_monthly_returns(returns: DataFrame) -> DataFrame:
    """Return the latest valid row for each stock and month, keyed by ``(permno, month_end)``."""
    valid_df = filter_valid_returns(returns).selectExpr(
        *QUOTE_KEY, "last_day(trade_date) AS month_end", "ret", "me", "siccd"
    )
    return keep_latest(valid_df, ["permno", "month_end"], "trade_date").drop(
        "trade_date"
    )


def compute_excess_returns(returns: DataFrame, risk_free: DataFrame) -> DataFrame:
    """Compute monthly returns with ``rf`` and ``ret_excess``; both are null for months without a risk-free rate."""
    return with_excess_returns(get_monthly_returns(returns), risk_free)


def with_excess_returns(rows: DataFrame, risk_free: DataFrame) -> DataFrame:
    """Add ``rf`` and ``ret_excess`` to a DataFrame with ``month_end`` and the monthly return ``ret``."""
    rates = risk_free.select("month_end", "rf")
    return join_monthly(rows, rates).selectExpr(
        *map(quote_identifier, rows.columns), "rf", "ret - rf AS ret_excess"
    )


def targets(raw: RawTables) -> DataFrame:
    """Build the prediction targets from the raw tables using :func:`compute_excess_returns`."""
    return compute_excess_returns(
        extract_returns_from_raw(raw),
        extract_risk_free_and_market(raw.factors.read())[0],
    )


def compute_attrition(
    prices: DataFrame,
    listings: DataFrame,
    characteristics: DataFrame,
    window: DateWindow = STUDY_WINDOW,
) -> DataFrame:
    """Count the observations remaining after each step from the price feed to the panel, by year.

    Each step flags quotes instead of filtering them, so all counts come from a single scan of the feed.
    """
    in_window = f"trade_date BETWEEN DATE '{window.start}' AND DATE '{window.end}'"
    valid_record_id = f"IF({VALID_PRICE_FILTER} AND {in_window}, record_id, NULL)"
    versions = with_market_equity(prices).selectExpr(
        *QUOTE_KEY, f"{valid_record_id} AS usable", f"{VALID_RETURN_FILTER} AS clean"
    )
    quotes = (
        repartition_by_keys(versions, prices.count(), "permno")
        .groupBy(*QUOTE_KEY)
        .agg(
            F.expr("count(*) AS n_delivered"),
            F.expr("count(usable) > 0 AS priced"),
            F.expr("max_by(clean, usable) AS clean"),
        )
    )
    listing_intervals = listings.selectExpr(
        "permno", "namedt", "nameendt", f"{ELIGIBLE_LISTING_FILTER} AS eligible"
    ).distinct()
    stock_months = (
        join_valid_listing(quotes, listing_intervals, "left")
        .groupBy(*quotes.columns)
        .agg(
            F.expr("count(namedt) > 0 AS listed"),
            F.expr("bool_or(eligible) AS eligible"),
        )
        .groupBy("permno", F.expr("last_day(trade_date) AS month_end"))
        .agg(
            F.expr("sum(n_delivered) AS n_delivered"),
            F.expr("count(*) AS n_quotes"),
            F.expr("count_if(listed) AS n_listed"),
            F.expr("count_if(eligible) AS n_eligible"),
            F.expr("count_if(eligible AND priced) AS n_extracted"),
            F.expr("least(count_if(eligible AND clean), 1) AS n_clean"),
        )
    )
    characteristic_keys = characteristics.selectExpr(
        "permno", "month_end", "true AS described"
    )
    return (
        stock_months.join(characteristic_keys, ["permno", "month_end"], "left")
        .groupBy(F.expr("year(month_end) AS trade_year"))
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in stock_months.columns[2:]),
            F.expr("count_if(n_clean = 1 AND described) AS n_matched"),
        )
    )
