"""Streaming jobs that consume the directory update feed."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tianguis.functions import fields
from tianguis.operators.staging import stage
from tianguis.plans.common import establishments
from tianguis.plans.search.market import MarketSearch
from tianguis.sources import schemas
from tianguis.sources.published import PublishedTable
from tianguis.sources.store import DirectoryStore
from tianguis.sources.updates import get_latest_updates, is_closure, get_valid_updates
from tianguis.streaming.feed import FILES_PER_BATCH, FeedJob, epoch_week

IDS_PER_PARTITION = 1_000_000
MAX_PARTITIONS = 10_000
# The partitions affected by a batch are compacted once they average this many folders each.
FOLDERS_PER_PART = 16


class DirectoryUpserts(FeedJob):
    """Upserts updates into a :class:`DirectoryStore` initialized from ``directory``.

    Each batch is visible to all readers as soon as it is processed. Pending updates are compacted into
    the state partitions when they reach ``compaction_ratio`` of the directory's row count, and whenever
    the job has caught up. The ratio does not affect results.
    """

    schema = schemas.DIRECTORY_UPDATES

    def __init__(self, directory: DataFrame, out: str, compaction_ratio: float = 0.1):
        super().__init__(directory.sparkSession, out)
        self.store = DirectoryStore(self.spark, out).initialize(directory)
        self._fold_at = compaction_ratio * self.store.read().count()

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.add_updates(batch_df)
        if self.store.n_waiting >= self._fold_at:
            self.store.fold_updates()

    def catch_up(self, feed: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        self.start(feed, files_per_batch).awaitTermination()
        self.store.fold_updates()
        return self.read()

    def read(self) -> DataFrame:
        return self.store.read()


class CompetitorAlerts(FeedJob):
    """Emits one alert per saved search for each match or competitor that opens in its catchment area.

    Catchments and winners are computed at startup, so batches never read the directory.
    """

    schema = schemas.DIRECTORY_UPDATES

    def __init__(self, search: MarketSearch, out: str):
        super().__init__(search.directory.sparkSession, out)
        self._search = search
        self._alerts = PublishedTable(self.spark, f"{out}/alerts", partition_by="week")

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        openings_df = get_valid_updates(batch_df).filter(F.col("change_type") == "open")
        alerts_df = self._search.classify(
            openings_df.dropna(subset=["geometry_wkt", "nom_estab"])
        ).select(
            "request_id",
            "update_id",
            "estab_id",
            "role",
            "nom_estab",
            "changed_at",
            epoch_week(F.col("changed_at")),
        )
        self._alerts.append_new(alerts_df.distinct(), "update_id")

    def read(self) -> DataFrame:
        return self._alerts.read().drop("week")


class MarketCounts(FeedJob):
    """Maintains establishment counts per state and sector, with entries and exits since the initial snapshot.

    For each establishment in a batch, its previous contribution to the counts is retracted and its
    current one is added. The directory is read only at initialization. After that, each establishment's
    original market (``home``) and updates are stored in a history table hash-partitioned by ID, and a
    batch reads only the partitions containing its IDs.
    """

    schema = schemas.DIRECTORY_UPDATES
    MOVE = "struct<changed_at: timestamp_ntz, update_id: bigint, market: struct<cve_ent: int, sector: string>>"

    def __init__(
        self, directory: DataFrame, out: str, ids_per_part: int = IDS_PER_PARTITION
    ):
        super().__init__(directory.sparkSession, out)
        self._counts = PublishedTable(self.spark, f"{out}/counts")
        self._stories = PublishedTable(
            self.spark, f"{out}/stories", partition_by="part"
        )
        if not self._stories.exists():
            n_parts = min(
                MAX_PARTITIONS, math.ceil((directory.count() + 1) / ids_per_part)
            )
            null_update = F.lit(None).cast(self.MOVE).alias("move")
            snapshot_df = establishments(
                directory, self._market().alias("home")
            ).select("*", null_update, self._part(n_parts))
            self._stories.write(snapshot_df, n_parts=n_parts)
        if not self._counts.exists():
            baseline_df = (
                self._stories.read()
                .groupBy("home.cve_ent", "home.sector")
                .agg(F.count("*").alias("n_before"))
            )
            self._counts.write(
                baseline_df.selectExpr(
                    "*", "n_before AS n_now", "0L AS n_entered", "0L AS n_left"
                )
            )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        update_col = F.struct(
            "changed_at",
            "update_id",
            F.when(~is_closure(), self._market()).alias("market"),
        ).alias("move")
        partition_col = self._part(self._stories.notes()["n_parts"])
        updates = stage(
            get_latest_updates(batch_df).select("estab_id", update_col, partition_col),
            parts=F.collect_set("part"),
        )
        partitions = set(updates.facts["parts"])
        history_df = self._stories.read(partitions)

        if self._counts.notes().get("batch_id") != batch_id:
            existing_df = history_df.join(
                updates.broadcast_if_small(updates.frame.select("estab_id")),
                "estab_id",
                "left_semi",
            )
            merged_df = (
                existing_df.withColumn("was", F.col("move"))
                .unionByName(updates.frame, allowMissingColumns=True)
                .groupBy("estab_id")
                .agg(*(F.max(name).alias(name) for name in ("home", "was", "move")))
            )
            deltas_df = merged_df.select(
                F.inline(F.array(*self._effects("was", -1), *self._effects("move", 1)))
            )
            deltas_df = deltas_df.filter(F.col("market").isNotNull()).select(
                "market.*", "n_entered", "n_left"
            )
            self._counts.write(self._add(deltas_df), batch_id=batch_id)

        new_history_df = history_df.limit(0).unionByName(
            updates.frame, allowMissingColumns=True
        )
        if len(self._stories.folders(partitions)) < FOLDERS_PER_PART * len(partitions):
            self._stories.append(new_history_df)
        elif partitions:
            latest_aggs = (F.max(name).alias(name) for name in ("home", "move"))
            self._stories.replace(
                partitions,
                history_df.union(new_history_df)
                .groupBy("estab_id", "part")
                .agg(*latest_aggs),
            )

    @staticmethod
    def _market() -> Column:
        return F.struct("cve_ent", fields.sector_code())

    @staticmethod
    def _part(n_parts: int) -> Column:
        return F.pmod(F.hash("estab_id"), F.lit(n_parts)).alias("part")

    @staticmethod
    def _effects(update_col: str, sign: int) -> list[Column]:
        """Return an update's signed count deltas for entering the target market and leaving the original one."""
        target_market = F.col(update_col)["market"]
        original_market = F.col("home")
        delta = F.when(
            F.col(update_col).isNotNull() & ~target_market.eqNullSafe(original_market),
            sign,
        ).otherwise(0)
        return [
            F.struct(
                target_market.alias("market"),
                delta.alias("n_entered"),
                F.lit(0).alias("n_left"),
            ),
            F.struct(
                original_market.alias("market"),
                F.lit(0).alias("n_entered"),
                delta.alias("n_left"),
            ),
        ]

    def _add(self, deltas_df: DataFrame) -> DataFrame:
        n_before, n_entered, n_left = (
            F.coalesce(F.sum(name), F.lit(0))
            for name in ("n_before", "n_entered", "n_left")
        )
        return (
            self._counts.read()
            .unionByName(deltas_df, allowMissingColumns=True)
            .groupBy("cve_ent", "sector")
            .agg(
                n_before.alias("n_before"),
                (n_before + n_entered - n_left).alias("n_now"),
                n_entered.alias("n_entered"),
                n_left.alias("n_left"),
            )
            .filter((F.col("n_before") > 0) | (F.col("n_now") > 0))
        )

    def read(self) -> DataFrame:
        return self._counts.read()
