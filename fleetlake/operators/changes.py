"""Change data capture: diff two snapshots of a keyed table and merge changes into a target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from fleetlake.functions.columns import fingerprint
from fleetlake.operators.joins import lookup_join


def compute_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key, using null-safe equality for keys and values.

    The result has the keys, ``change_kind`` (insert, update or delete) and the non-key columns as
    the structs ``old`` and ``new``, each null if the key is missing from that snapshot.
    """
    value_cols = [name for name in new.columns if name not in keys]

    def pack_snapshot(snapshot: DataFrame, side: str) -> DataFrame:
        return snapshot.select(
            fingerprint(keys).alias("key_hash"),
            struct(*keys).alias("key"),
            struct(*value_cols).alias(side),
        )

    change_kind = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .otherwise("update")
    )
    return (
        pack_snapshot(old, "old")
        .join(pack_snapshot(new, "new"), ["key_hash", "key"], "full")
        .where(~col("old").eqNullSafe(col("new")))
        .select("key.*", change_kind.alias("change_kind"), "old", "new")
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the output of ``compute_changes`` to ``target``. The operation is idempotent."""
    upserts = changes.where(col("new").isNotNull()).select(*keys, "new.*")
    return anti_join_on_keys(target, changes, keys).unionByName(upserts)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``target`` with the ``source`` rows added, replacing any rows with matching keys."""
    return anti_join_on_keys(target, source, keys).unionByName(source)


def anti_join_on_keys(
    rows: DataFrame, excluded: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are not in ``excluded``, using null-safe equality.

    The leading hash lets a sort-merge join compare one number instead of the whole key.
    """
    key_hash = fingerprint(keys).alias("_key_hash")
    unmatched = lookup_join(
        rows.select("*", key_hash),
        excluded.select(*keys, key_hash),
        ["_key_hash", *keys],
        how="left_anti",
        match_nulls=True,
    )
    return unmatched.drop("_key_hash")
