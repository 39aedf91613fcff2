"""Streaming jobs that consume the web log."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tianguis.functions.text import parse_code
from tianguis.operators.joins import join_lookup
from tianguis.operators.staging import Staged, stage_lookup, stage
from tianguis.plans.search.log import (
    ANSWER_COLUMNS,
    answer_search_calls,
    parse_calls,
    parse_search_calls,
)
from tianguis.plans.search.names import filter_by_states, count_term_matches
from tianguis.sources import schemas
from tianguis.sources.catalog import get_listed_codes
from tianguis.sources.published import PublishedTable
from tianguis.streaming.feed import FeedJob, epoch_week

SESSION_GAP_MINUTES = 30


def _truncate_timestamp(timestamp: Column, minutes: int) -> Column:
    """Truncate to a multiple of ``minutes``. Avoids ``date_trunc``, which casts NTZ values to the session time zone."""
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    offset_minutes = (
        F.floor((F.hour(timestamp) * 60 + F.minute(timestamp)) / minutes) * minutes
    )
    return midnight + F.make_dt_interval(mins=offset_minutes.cast("int"))


def _session_gap_interval() -> Column:
    return F.make_dt_interval(mins=F.lit(SESSION_GAP_MINUTES))


def _collect_weekly_epoch_minutes(
    df: DataFrame, timestamp_agg: Column
) -> dict[int, int]:
    """Collect the value of ``timestamp_agg`` for each week, in minutes since the Unix epoch."""
    epoch_minutes = F.timestamp_diff(
        "MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), timestamp_agg
    )
    weekly_df = df.groupBy("week").agg(epoch_minutes.alias("minutes"))
    return weekly_df.agg(
        F.map_from_entries(F.collect_list(F.struct("week", "minutes")))
    ).first()[0]


class SearchAnswers(FeedJob):
    """Answers each search call exactly once, even if it arrives late or is duplicated.

    A state's directory rows are read only when a valid search uses a term not yet counted for that state.
    The counts are cached and reused by later searches for the same term and state, so a new directory
    requires a new ``out``.
    """

    schema = schemas.SEARCH_LOG

    def __init__(self, directory: DataFrame, catalog: DataFrame, out: str):
        super().__init__(directory.sparkSession, out)
        self._directory = directory
        self._catalog = catalog
        self._term_counts = PublishedTable(self.spark, f"{out}/term_counts")
        self._answers = PublishedTable(
            self.spark, f"{out}/answers", partition_by="week"
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        staged_calls = stage(
            parse_search_calls(batch_df, epoch_week(F.col("received_at")))
        )
        answers_df = answer_search_calls(
            staged_calls, self._catalog, self._directory, self._counts_of
        )
        self._answers.append_new(
            answers_df.select("log_id", *ANSWER_COLUMNS, "week"), "log_id"
        )

    def read(self) -> DataFrame:
        return self._answers.read().drop("week")

    def _counts_of(self, requested_df: DataFrame) -> DataFrame:
        join_keys = ["needle", "cve_ent"]
        requested = stage(requested_df, states=F.collect_set("cve_ent"))
        uncached = stage(
            self._term_counts.missing(requested, join_keys),
            states=F.collect_set("cve_ent"),
        )
        if uncached.n_rows or not self._term_counts.exists():
            counts_df = join_lookup(
                count_term_matches(
                    filter_by_states(self._directory, uncached.facts["states"]),
                    uncached.frame,
                ),
                uncached,
                join_keys,
            )
            # Add a row with null counts per (term, state) so that terms with no matches are cached too.
            counts_df = counts_df.unionByName(uncached.frame, allowMissingColumns=True)
            self._term_counts.append(
                counts_df.hint("rebalance", "cve_ent").sortWithinPartitions("cve_ent")
            )
        return join_lookup(
            filter_by_states(self._term_counts.read(), requested.facts["states"]),
            requested,
            join_keys,
        )


class CallRollup(FeedJob):
    """Deduplicates and aggregates timestamped calls using three tables partitioned by week.

    ``seen`` holds processed call IDs, ``details`` holds mergeable partial aggregates, and ``summary``
    holds the result. Each batch reads and rewrites only the partitions affected by its new calls.
    """

    schema = schemas.SEARCH_LOG

    def __init__(self, spark: SparkSession, out: str):
        super().__init__(spark, out)
        self._seen, self._details, self._summary = (
            PublishedTable(spark, f"{out}/{name}", partition_by="week")
            for name in ("seen", "details", "summary")
        )

    @abstractmethod
    def calls(self, batch_df: DataFrame) -> DataFrame:
        """Select the calls to aggregate from a batch, including ``log_id`` and ``requested_at``."""

    @abstractmethod
    def details(self, calls_df: DataFrame) -> DataFrame:
        """Compute partial aggregates for the given calls only."""

    @abstractmethod
    def merge(self, details_df: DataFrame) -> DataFrame:
        """Merge existing and new partial aggregates, assigning each row its ``week`` partition."""

    @abstractmethod
    def summarize(self, details_df: DataFrame) -> DataFrame:
        """Compute the final aggregates from entire weekly partitions."""

    def weeks_changed_by(self, staged_calls: Staged) -> list[int]:
        """Return the weeks whose partial aggregates these calls may affect."""
        return staged_calls.facts["weeks"]

    def notes_on(self, weeks: list[int]) -> dict:
        """Return the metadata to store with the summary after rewriting ``weeks``."""
        return {}

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        event_time = F.col("requested_at")
        calls = self.calls(batch_df.filter(event_time.isNotNull())).withColumn(
            "week", epoch_week(event_time)
        )
        calls = stage(calls, weeks=F.collect_set("week"))
        # Duplicates are exact copies, so deduplication only needs to check each call's own week.
        new_calls = stage(
            self._seen.missing(calls, "log_id", calls.facts["weeks"]),
            weeks=F.collect_set("week"),
        )

        if self._details.notes().get("batch_id") != batch_id:
            weeks = self.weeks_changed_by(new_calls)
            new_details_df = self.details(new_calls.frame)
            existing_df = self._details.read(weeks, like=new_details_df).drop("week")
            self._details.replace(
                weeks,
                self.merge(existing_df.unionByName(new_details_df)),
                batch_id=batch_id,
                weeks=weeks,
            )
        weeks = self._details.notes()["weeks"]
        self._summary.replace(
            weeks, self.summarize(self._details.read(weeks)), **self.notes_on(weeks)
        )
        # Mark calls as seen last, so that a retry of an interrupted batch still treats them as new.
        self._seen.append(new_calls.frame.select("log_id", "week"))

    def read(self) -> DataFrame:
        return self._summary.read().drop("week")


class HourlyDemand(CallRollup):
    """Counts searches per hour and state. Calls arriving over an hour late are counted separately."""

    def __init__(self, catalog: DataFrame, out: str):
        super().__init__(catalog.sparkSession, out)
        self._states = stage_lookup(
            get_listed_codes(catalog).select(
                "postal_code", F.array_min("states").alias("state")
            )
        )

    def calls(self, batch_df: DataFrame) -> DataFrame:
        is_late = F.col("received_at") > F.col("requested_at") + F.make_dt_interval(
            hours=F.lit(1)
        )
        return parse_search_calls(batch_df, is_late.alias("late")).select(
            "log_id",
            "requested_at",
            "late",
            parse_code("codigo_postal").alias("postal_code"),
        )

    def details(self, calls_df: DataFrame) -> DataFrame:
        return calls_df.groupBy(
            _truncate_timestamp(F.col("requested_at"), 60).alias("hour_start"),
            "postal_code",
        ).agg(
            F.count_if(~F.col("late")).alias("n_searches"),
            F.count_if("late").alias("n_late"),
        )

    def merge(self, details_df: DataFrame) -> DataFrame:
        return details_df.groupBy(
            "hour_start", "postal_code", epoch_week(F.col("hour_start"))
        ).agg(F.sum("n_searches").alias("n_searches"), F.sum("n_late").alias("n_late"))

    def summarize(self, details_df: DataFrame) -> DataFrame:
        return (
            details_df.join(self._states, "postal_code", "left")
            .groupBy("week", "hour_start", "state")
            .agg(
                F.sum("n_searches").alias("n_searches"),
                F.count(F.when(F.col("n_searches") > 0, F.col("postal_code"))).alias(
                    "n_postal_codes"
                ),
                F.sum("n_late").alias("n_late"),
            )
        )


class SearchSessions(CallRollup):
    """Sessionizes each visitor's calls with a 30-minute inactivity gap. A late call can merge two sessions.

    ``details`` has one row per session and term. Sessions are partitioned by the week of their last call,
    and the metadata records each week's earliest session start. Calls are pre-aggregated into 30-minute
    buckets, which cannot span a session gap, so even a bot has at most 48 rows per day to sort.
    """

    SESSION = ["visitor_id", "first_at", "last_at"]

    def calls(self, batch_df: DataFrame) -> DataFrame:
        calls_df = parse_calls(batch_df.filter(F.col("visitor_id").isNotNull()))
        return calls_df.select(
            "log_id",
            "visitor_id",
            "requested_at",
            F.upper("actividad_to_search").alias("term"),
        )

    def weeks_changed_by(self, staged_calls: Staged) -> list[int]:
        """Return weeks within 30 minutes of a call, plus later weeks with a session starting by that window's end."""
        bounds_df = staged_calls.frame.select(
            F.explode(
                F.array(
                    *(
                        F.col("requested_at") + sign * _session_gap_interval()
                        for sign in (-1, 1)
                    )
                )
            )
        )
        max_bound_by_week = _collect_weekly_epoch_minutes(
            bounds_df.withColumn("week", epoch_week(F.col("col"))), F.max("col")
        )
        overlapping_weeks = (
            session_week
            for session_week, min_start in self._summary.notes().get("beginnings", [])
            if any(
                week < session_week and min_start <= max_bound
                for week, max_bound in max_bound_by_week.items()
            )
        )
        return sorted({*max_bound_by_week, *overlapping_weeks})

    def notes_on(self, weeks: list[int]) -> dict:
        unchanged_starts = {
            week: min_start
            for week, min_start in self._summary.notes().get("beginnings", [])
            if week not in weeks
        }
        return {
            "beginnings": sorted(
                (
                    unchanged_starts
                    | _collect_weekly_epoch_minutes(
                        self._details.read(weeks), F.min("first_at")
                    )
                ).items()
            )
        }

    def details(self, calls_df: DataFrame) -> DataFrame:
        bucket_keys = ["visitor_id", "slot"]
        bucketed_df = calls_df.withColumn(
            "slot", _truncate_timestamp(F.col("requested_at"), SESSION_GAP_MINUTES)
        )
        bounds_df = bucketed_df.groupBy(*bucket_keys).agg(
            F.min("requested_at").alias("first_at"),
            F.max("requested_at").alias("last_at"),
        )
        term_counts_df = bucketed_df.groupBy(*bucket_keys, "term").agg(
            F.count("*").alias("n_calls")
        )
        return term_counts_df.join(bounds_df, bucket_keys).select(
            *self.SESSION, "term", "n_calls"
        )

    def merge(self, details_df: DataFrame) -> DataFrame:
        details_df = stage(details_df).frame
        visitor_window = Window.partitionBy("visitor_id").orderBy("first_at", "last_at")
        previous_end = F.max("last_at").over(
            visitor_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_window = Window.partitionBy("visitor_id", "number")
        sessions_df = (
            details_df.select(*self.SESSION)
            .distinct()
            .withColumn(
                "after_silence",
                F.col("first_at") >= previous_end + _session_gap_interval(),
            )
            .withColumn("number", F.count_if("after_silence").over(visitor_window))
            .withColumns(
                {
                    "start": F.min("first_at").over(session_window),
                    "end": F.max("last_at").over(session_window),
                }
            )
        )
        return (
            details_df.join(sessions_df, self.SESSION)
            .groupBy(
                "visitor_id",
                F.col("start").alias("first_at"),
                F.col("end").alias("last_at"),
                "term",
            )
            .agg(F.sum("n_calls").alias("n_calls"))
            .withColumn("week", epoch_week(F.col("last_at")))
        )

    def summarize(self, details_df: DataFrame) -> DataFrame:
        search_count = F.when(F.col("term").isNotNull(), F.col("n_calls")).otherwise(0)
        return details_df.groupBy("week", *self.SESSION).agg(
            F.sum("n_calls").alias("n_calls"),
            F.sum(search_count).alias("n_searches"),
            F.count("term").alias("n_terms"),
        )
