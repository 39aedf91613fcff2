"""Directory storage, partitioned by state and refreshed by bulk editions and incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tianguis.functions.geometry import EMPTY_POINT_WKB, to_wkb
from tianguis.operators.joins import split_by_bloom_filter
from tianguis.operators.points import with_text_point
from tianguis.operators.ranking import first_per_group
from tianguis.operators.staging import Staged, stage
from tianguis.sources.published import PublishedTable
from tianguis.sources.schemas import RECORD_FIELDS
from tianguis.sources.updates import (
    get_latest_updates,
    is_closure,
    get_rejected_updates,
)

VERSION_COLUMNS = ["changed_at", "last_update_id"]


def _to_store_schema(records: DataFrame, source: str) -> DataFrame:
    return records.select(
        *RECORD_FIELDS,
        "geometry",
        F.lit(source).alias("source"),
        F.lit(None).cast("long").alias("last_update_id"),
    )


def _updates_to_store_schema(updates: DataFrame) -> DataFrame:
    # Searches skip a record only if its geometry is null, so unparseable WKT is stored as an empty point.
    fallback_geometry = F.when(
        F.col("geometry_wkt").isNotNull(), F.lit(EMPTY_POINT_WKB)
    )
    return with_text_point(get_latest_updates(updates)).select(
        *RECORD_FIELDS,
        F.coalesce(to_wkb(F.col("x"), F.col("y")), fallback_geometry).alias("geometry"),
        F.lit("update").alias("source"),
        "changed_at",
        F.col("update_id").alias("last_update_id"),
        is_closure().alias("closed"),
    )


def _collect_states(df: DataFrame) -> set[int]:
    return set(df.agg(F.collect_set("cve_ent")).first()[0])


def _find_changed_states(
    old: DataFrame, new: DataFrame, states: set[int], columns: list[str]
) -> set[int]:
    """Return the subset of ``states`` whose old and new rows differ in count or in the given columns."""
    signed = new.withColumn("sign", F.lit(1)).unionByName(
        old.withColumn("sign", F.lit(-1))
    )
    net_counts = (
        signed.filter(F.col("cve_ent").isin(*states))
        .groupBy(*columns)
        .agg(F.sum("sign").alias("sign"))
    )
    return _collect_states(net_counts.filter(F.col("sign") != 0))


def _deduplicate_rows(directory: DataFrame) -> DataFrame:
    """Drop exact duplicates. If few ids are duplicated, full rows are shuffled only for those ids."""
    keyed = directory.withColumn("_id", F.xxhash64("estab_id"))
    dup_ids = stage(keyed.groupBy("_id").count().filter("count > 1").select("_id"))
    if not dup_ids.is_small():
        return directory.distinct()
    unique, duplicates = (
        keyed.join(F.broadcast(dup_ids.frame), "_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique.unionByName(duplicates.distinct()).drop("_id")


def _ids(staged: Staged) -> DataFrame:
    return staged.broadcast_if_small(staged.frame.select("estab_id"))


def _get_upsert_records(updates: Staged) -> DataFrame:
    return updates.frame.filter(~F.col("closed")).drop("closed", "changed_at")


def _apply_updates(df: DataFrame, updates: Staged) -> DataFrame:
    return df.join(_ids(updates), "estab_id", "left_anti").unionByName(
        _get_upsert_records(updates)
    )


class DirectoryStore:
    """A business directory under ``root`` with one row per establishment, partitioned by state.

    Every method is safe to retry after an interruption, and changes rewrite only the affected partitions.
    Updates can also be buffered in a small pending table, so that a continuous feed does not rewrite
    every partition on each batch. Always query through :meth:`read`, which merges pending updates on read.

    The timestamp of each establishment's last applied update is stored in a separate table, so stale,
    late-arriving updates can be discarded, even after a closure, without scanning any state partition.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.quarantine = PublishedTable(spark, f"{root}/rejected_updates")
        self._states = PublishedTable(spark, f"{root}/states", partition_by="cve_ent")
        self._waiting = PublishedTable(spark, f"{root}/waiting_updates")
        self._stamps = PublishedTable(spark, f"{root}/update_stamps")

    def exists(self) -> bool:
        """Return whether the store has been initialized."""
        return self._states.exists()

    def folders(self) -> list[str]:
        """Return the data folders in use. Other revisions can be deleted once no job reads them."""
        tables = self._states, self._waiting, self._stamps, self.quarantine
        return [folder for table in tables for folder in table.folders()]

    def initialize(self, directory: DataFrame) -> "DirectoryStore":
        """Initialize the store from ``directory``, unless it already exists."""
        if not self.exists():
            self._states.write(_to_store_schema(_deduplicate_rows(directory), "stored"))
        return self

    @property
    def n_waiting(self) -> int:
        """The number of pending updates not yet compacted into the state partitions."""
        return self._waiting.notes().get("n_rows", 0)

    def read(self) -> DataFrame:
        """Return the open establishments with all updates applied, including ``source`` and ``last_update_id``.

        Filtering on ``cve_ent`` prunes the other state partitions.
        """
        # Read pending updates first, so that a concurrent compaction can at worst apply them twice.
        pending = self._still_due() if self.n_waiting else None
        return (
            _apply_updates(self._states.read(), pending)
            if pending
            else self._states.read()
        )

    def add_updates(self, updates: DataFrame) -> None:
        """Make valid updates visible to readers and quarantine invalid ones. Cost scales with the update count."""
        self.quarantine.append_new(get_rejected_updates(updates), "update_id")
        new_updates = stage(_updates_to_store_schema(updates))
        self._waiting.append(
            new_updates.frame, n_rows=self.n_waiting + new_updates.n_rows
        )

    def fold_updates(self) -> None:
        """Compact pending updates into the state partitions where records are added, removed or modified."""
        if not self.n_waiting:
            return
        pending = self._still_due()
        self._stamps.append(pending.frame.select("estab_id", *VERSION_COLUMNS))
        stored = self._states.read().join(_ids(pending), "estab_id", "left_semi")
        upserts = _get_upsert_records(pending)
        versions = (
            stored.unionByName(upserts)
            .groupBy("estab_id", "last_update_id", "cve_ent")
            .count()
        )
        if affected_states := _collect_states(versions.filter("count = 1")):
            self._rewrite(
                affected_states, self._states.read(affected_states), pending, upserts
            )
        self._waiting.write(pending.frame.limit(0), n_rows=0)

    def merge_updates(self, updates: DataFrame, start: DataFrame | None = None) -> None:
        """Merge the updates into the store as upserts and deletes.

        An uninitialized store is seeded from the directory ``start``, with the updates applied in the same write.
        """
        if start is None or self.exists():
            self.add_updates(updates)
            self.fold_updates()
            return
        self.quarantine.write(get_rejected_updates(updates))
        pending = stage(_updates_to_store_schema(updates))
        self._stamps.write(pending.frame.select("estab_id", *VERSION_COLUMNS))
        unchanged = _to_store_schema(
            start.join(_ids(pending), "estab_id", "left_anti").distinct(), "stored"
        )
        self._states.write(unchanged.unionByName(_get_upsert_records(pending)))

    def replace_states(self, edition: DataFrame) -> None:
        """Overwrite the state partitions covered by a new edition.

        Establishments in the edition are removed from any state they were previously stored in.
        Unchanged partitions are not rewritten.
        """
        self.fold_updates()
        incoming = stage(
            _to_store_schema(edition, "download"), states=F.collect_set("cve_ent")
        )
        edition_states = set(incoming.facts["states"])
        stored = self._states.read()
        other_state_rows = stored.filter(~F.col("cve_ent").isin(*edition_states))
        affected_states = _collect_states(
            other_state_rows.join(_ids(incoming), "estab_id", "left_semi")
        )
        # Row counts detect most changed states. Only the remaining ones need a full record comparison.
        for columns in (["cve_ent", "source"], stored.columns):
            if states_to_check := edition_states - affected_states:
                affected_states |= _find_changed_states(
                    stored, incoming.frame, states_to_check, columns
                )
        if affected_states:
            self._rewrite(affected_states, other_state_rows, incoming, incoming.frame)

    def _rewrite(
        self, states: set[int], stored: DataFrame, changes: Staged, records: DataFrame
    ) -> None:
        """Overwrite the given states with ``records`` plus the ``stored`` rows whose id is not in ``changes``."""
        stored, records = (
            df.filter(F.col("cve_ent").isin(*states)) for df in (stored, records)
        )
        if changes.is_small():
            retained = stored.join(_ids(changes), "estab_id", "left_anti")
        else:
            possible_matches, retained = split_by_bloom_filter(
                stored, changes, "estab_id"
            )
            records = possible_matches.join(
                _ids(changes), "estab_id", "left_anti"
            ).unionByName(records)
        self._states.replace(states, records, retained)

    def _still_due(self) -> Staged:
        """Return the latest pending update per establishment, unless a newer one has already been applied."""
        version = F.struct(*VERSION_COLUMNS)
        latest = stage(
            first_per_group(self._waiting.read(), ["estab_id"], [version.desc()])
        )
        applied = self._stamps.read(like=latest.frame).join(
            _ids(latest), "estab_id", "left_semi"
        )
        joined = latest.frame.join(
            applied.groupBy("estab_id").agg(F.max(version).alias("applied")),
            "estab_id",
            "left",
        )
        return stage(
            joined.filter(
                F.col("applied").isNull() | (version >= F.col("applied"))
            ).drop("applied")
        )
