"""Keyed tables with merge-on-read upserts, whose cost scales with the size of the update."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wavetally.operators.joins import join_lookup
from wavetally.sources.stored import StoredTable
from wavetally.workspace import materialize, scratch_scope

# Compact once the change log exceeds this fraction of the base size in bytes. This amortizes each
# rewrite over a proportional volume of updates and limits the changes that a read has to merge.
FOLD_AT_SHARE = 0.5

_BASE, _CHANGES = "base", "changes"
_UPDATE, _REMOVED = "_update", "_removed"


class KeyedTable(StoredTable):
    """A base snapshot plus a change log. Upserts append to the log and reads merge it by key.

    By default, each key resolves to the rows of its latest update. If `combine` is given, it merges
    the rows of all the key's updates, and must not depend on how they are grouped or ordered. Key
    comparison is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(
            spark, path, when(col(_UPDATE) == 0, _BASE).otherwise(_CHANGES)
        )
        self.keys = list(keys)
        self._combine = combine

    @property
    def has_changes(self) -> bool:
        """Whether there are uncompacted changes that a read has to merge."""
        return _CHANGES in self.parts

    def read(self) -> DataFrame:
        """Return the current rows. Rows of unchanged keys come directly from the base files."""
        if _CHANGES not in self.parts:
            return self._read([_BASE]).drop(_UPDATE, _REMOVED)
        return self._settled(self._read([_CHANGES]))

    def read_unsettled(self) -> DataFrame:
        """Return the stored rows in a single scan without merging, including superseded rows."""
        return (
            self._read([_BASE, _CHANGES]).filter(~col(_REMOVED)).drop(_UPDATE, _REMOVED)
        )

    def upsert(
        self, df: DataFrame, removed: DataFrame | None = None, **progress
    ) -> None:
        """Upsert `df` by key. Without `combine`, `removed` can list other keys to delete."""
        if not self.exists:
            self.reset(df, **progress)
            return
        changes = _with_update_metadata(df, self.version)
        if removed is not None:
            deletes = _with_update_metadata(
                removed.select(*self.keys), self.version, removed=True
            )
            changes = changes.unionByName(deletes, allowMissingColumns=True)
        if self.size_of(_CHANGES) > FOLD_AT_SHARE * self.size_of(_BASE):
            self._fold_in(changes, progress)
        else:
            self.append(changes, **progress)

    def reset(self, df: DataFrame, **progress) -> None:
        """Overwrite the entire table with `df`."""
        self.replace(_with_update_metadata(df, 0), self.parts, **progress)

    @scratch_scope()
    def _fold_in(self, changes: DataFrame, progress: dict) -> None:
        """Compact all changes into the base, skipping the rewrite if this update is empty."""
        staged = materialize(changes, "changes")
        if staged.isEmpty():
            self.append(staged, **progress)
        else:
            self.reset(
                self._settled(self._read([_CHANGES]).unionByName(staged)), **progress
            )

    def _settled(self, changes: DataFrame) -> DataFrame:
        base = self._read([_BASE]).drop(_UPDATE, _REMOVED)
        latest_versions = changes.groupBy(*self.keys).agg(
            F.max(_UPDATE).alias("_latest")
        )
        unchanged = join_lookup(
            base, latest_versions, self.keys, "anti", nulls_match=True
        )
        if self._combine:
            matched_base = join_lookup(
                base, latest_versions, self.keys, "semi", nulls_match=True
            )
            updated = self._combine(
                matched_base.unionByName(changes.drop(_UPDATE, _REMOVED))
            )
        else:
            is_current = (col(_UPDATE) == col("_latest")) & ~col(_REMOVED)
            updated = join_lookup(
                changes,
                latest_versions,
                self.keys,
                "semi",
                nulls_match=True,
                also=is_current,
            )
        return unchanged.unionByName(updated.drop(_UPDATE, _REMOVED))


def _with_update_metadata(
    df: DataFrame, version: int, removed: bool = False
) -> DataFrame:
    return df.withColumns({_UPDATE: lit(version), _REMOVED: lit(removed)})
