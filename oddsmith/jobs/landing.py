"""Ingestion jobs that parse fetched data and write it to the data lake, partitioned by day."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from oddsmith.functions.times import utc_day, utc_midnight
from oddsmith.ingestion import forum, listings, market_data, searches
from oddsmith.ingestion.responses import read_payloads, unreadable_responses
from oddsmith.operators.frames import with_columns, keep_latest, summarise, union_all
from oddsmith.operators.joins import join_lookup
from oddsmith.runtime import cached, map_concurrently, run_concurrently
from oddsmith.sources.lake import DATE_PARTITION_COLUMNS, date_in_predicate
from oddsmith.sources.tables import Tables
from oddsmith.sources.workspace import Workspace
from oddsmith.text.cleaning import MAX_SCORING_LENGTH
from oddsmith.text.sentiment import with_sentiment

log = logging.getLogger(__name__)

FETCH_DAY = utc_day("fetched_at")
RAW_TABLES = ("price_history", "order_books", "posts", "search_interest")


@dataclass(frozen=True)
class RawIngestor:
    """Ingests the data fetched on ``days``, or on all days if ``days`` is None.

    Each ingestion method writes one source and returns its rows as read back from the lake.
    Malformed responses are quarantined under ``unreadable_<endpoint>`` without affecting the rest.
    A rerun overwrites the partition of every day it covers, even if that day now yields no rows.
    """

    tables: Tables
    workspace: Workspace
    days: Collection[date] | None = None

    def on(self, days: Collection[date]) -> RawIngestor:
        """Return a copy of this ingestor for the given days."""
        return RawIngestor(self.tables, self.workspace, days)

    def fetched(self, table: str = "api_responses") -> DataFrame:
        """Return a table's rows for the selected days. The range filter enables file skipping."""
        df = self.tables[table]
        if self.days:
            start = utc_midnight(f"DATE '{min(self.days)}'")
            end = utc_midnight(f"DATE '{max(self.days)}' + 1")
            df = df.filter(f"fetched_at >= {start} AND fetched_at < {end}")
        return (
            df
            if self.days is None
            else df.filter(date_in_predicate(FETCH_DAY, self.days))
        )

    def fetch_days(self, table: str = "api_responses") -> list[date]:
        """Return the selected days, or every fetch date in the table if ``days`` is None."""
        if self.days is not None:
            return sorted(self.days)
        days_df = self.tables[table].selectExpr(FETCH_DAY).distinct()
        return sorted(day for (day,) in days_df.collect())

    def check_listings(self) -> dict[date, list[str]]:
        """Validate each day's open listing, write the report and return the errors by day."""
        report = self._file(
            "listing_checks", listings.validate_listings(self.fetched())
        )
        errors = {day: ["no listing was fetched"] for day in self.days or ()}
        errors |= {row.run_date: row.errors for row in report.collect()}
        for day, messages in sorted(errors.items()):
            if messages:
                log.warning(
                    "The market listing of %s is invalid: %s", day, "; ".join(messages)
                )
        return errors

    def markets(
        self, source: str = "markets", skip: Collection[date] = ()
    ) -> DataFrame:
        """Ingest open listings without validation. Days in ``skip`` are written as empty."""
        date_filter = f"NOT {date_in_predicate('run_date', skip)}"
        return self._file_parsed(
            source,
            "open_markets",
            lambda pages: listings.open_markets(pages).filter(date_filter),
        )

    def valid_markets(self) -> DataFrame:
        """Ingest open listings for days that pass validation. Other days are written as empty."""
        errors = self.check_listings()
        return self.markets(skip=[day for day in errors if errors[day]])

    def prices(self, listed_markets: DataFrame | None = None) -> DataFrame:
        """Ingest prices, optionally only for the (run_date, market_id) keys in ``listed_markets``."""
        return self._file_parsed(
            "prices" if listed_markets is None else "listed_prices",
            "prices",
            lambda responses: _filter_to_listed_markets(
                market_data.parse_price_points(responses), listed_markets
            ),
            ["token_id", "ts"],
        )

    def trades(self) -> DataFrame:
        """Ingest trades without deduplicating them."""
        return self._file_parsed(
            "trades", "trades", market_data.trades, ["token_id", "ts"]
        )

    def trends(self) -> DataFrame:
        """Ingest search interest as one row per keyword and date."""
        return self._file_parsed("trends", "interest", searches.interest_points)

    def sentiment(
        self,
        listed_markets: DataFrame | None = None,
        max_length: int | None = MAX_SCORING_LENGTH,
    ) -> DataFrame:
        """Ingest all post fields plus title sentiment. ``listed_markets`` filters as in ``prices``."""
        posts = _filter_to_listed_markets(
            forum.normalise_posts(self.fetched("posts")), listed_markets
        )
        source = "sentiment" if listed_markets is None else "listed_sentiment"
        scored_posts = with_sentiment(
            posts, self.tables["lexicon"], "title", max_length
        )
        return self._file(source, scored_posts, table="posts")

    def books(self) -> DataFrame:
        """Ingest deduplicated order books with numeric levels, best prices and spread."""
        books = keep_latest(self.fetched("order_books"), ["book_id"], ["fetched_at"])
        normalised = with_columns(
            market_data.normalise_order_books(books), run_date=FETCH_DAY
        )
        return self._file("books", normalised, table="order_books")

    def listed_objects(self, endpoint: str) -> DataFrame:
        """Ingest every record of the open or closed listings, with its ingestion order."""
        return self._file_parsed(
            endpoint, endpoint, lambda pages: listings.listed_objects(pages, endpoint)
        )

    def unreadable(self, endpoint: str) -> DataFrame:
        """Quarantine an endpoint's malformed responses, with the failure reason."""
        return self._file(
            f"unreadable_{endpoint}", unreadable_responses(self.fetched(), endpoint)
        )

    def archive(self, table_names: Sequence[str] = RAW_TABLES) -> DataFrame:
        """Copy raw tables to the lake unchanged; report rows, markets, files and bytes per day."""
        lake = self.workspace.lake
        partition_cols = ["source", *DATE_PARTITION_COLUMNS]

        def archive_table(name: str) -> tuple[DataFrame, DataFrame]:
            df = self.fetched(name)
            lake.write(name, df, FETCH_DAY, days=self.days or ())
            archived = with_columns(
                lake.read_dated(name, df.schema), source=f"'{name}'"
            )
            return archived.select(*partition_cols, "market_id"), lake.list_files(
                f"source={name}"
            )

        rows_df, files_df = map(
            union_all,
            zip(*map_concurrently(lake.spark, archive_table, table_names), strict=True),
        )
        row_stats = summarise(
            rows_df,
            partition_cols,
            n_rows="count(*)",
            n_markets="count(DISTINCT market_id)",
        )
        file_stats = summarise(
            files_df, partition_cols, n_files="count(*)", n_bytes="sum(n_bytes)"
        )
        return row_stats.join(file_stats, partition_cols)

    def _file(
        self,
        source: str,
        df: DataFrame,
        sort_by: Sequence[str] = (),
        table: str = "api_responses",
    ) -> DataFrame:
        lake = self.workspace.lake
        days = self.fetch_days(table) if lake.holds(source) else self.days
        lake.write(source, df, "run_date", sort_by, days or ())
        return lake.read(source, df.schema, days)

    def _file_parsed(
        self,
        source: str,
        endpoint: str,
        transform: Callable[[DataFrame], DataFrame],
        sort_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write an endpoint's rows and its malformed responses, parsing each body only once."""
        with cached(read_payloads(self.fetched(), endpoint)) as parsed:
            malformed = unreadable_responses(parsed, endpoint)
            written, _ = run_concurrently(
                self.tables.spark,
                lambda: self._file(source, transform(parsed), sort_by),
                lambda: self._file(f"unreadable_{endpoint}", malformed),
            )
        return written


def _filter_to_listed_markets(
    df: DataFrame, listed_markets: DataFrame | None
) -> DataFrame:
    if listed_markets is None:
        return df
    return join_lookup(df, listed_markets, ["run_date", "market_id"]).select(df.columns)
