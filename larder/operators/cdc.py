"""Change-data apply: current state of a keyed table from a snapshot and a change log.

Changes are ordered by (lsn, seq).  Per key the highest change decides, and a
delete wins a tie; an insert or update makes the row equal to that change, a
delete removes the key.  Keys without changes keep their snapshot row.

The winner is found with one ``max`` over a struct per key.  That aggregate is
combined map-side, so a hot key costs one partial row per task rather than
one task holding all of its changes, and arrival order and replays (exact
repeats of a change) cannot affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

DELETE = "delete"


def _versioned(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], types: dict[str, str], is_change: bool
) -> DataFrame:
    """Rows tagged with their ordering struct: (source, lsn, seq, is_delete) then the values."""
    present = set(df.columns)
    values = [F.col(c).cast(types[c]).alias(c) if c in present else F.lit(None).cast(types[c]).alias(c)
              for c in columns]
    if is_change:
        order = [F.lit(1).alias("src"), F.col("lsn"), F.col("seq"),
                 (F.col("op") == DELETE).cast("int").alias("is_delete")]
    else:
        order = [F.lit(0).alias("src"), F.lit(None).cast("long").alias("lsn"),
                 F.lit(None).cast("long").alias("seq"), F.lit(0).alias("is_delete")]
    return df.select(*[F.col(k) for k in keys], F.struct(*order, *values).alias("v"))


def latest_versions(
    snapshot: DataFrame | None, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Per key, the deciding row as (keys..., v struct), tombstones included.

    ``columns`` are the value columns carried by the result; a column missing
    from the snapshot or the log reads NULL there.  Keeping tombstones lets a
    later batch of older changes be applied without reviving deleted keys.
    """
    types = dict(snapshot.dtypes) if snapshot is not None else {}
    types.update(changes.dtypes)
    types = {c: types.get(c, "string") for c in columns}
    parts = [_versioned(changes, keys, columns, types, is_change=True)]
    if snapshot is not None:
        parts.insert(0, _versioned(snapshot, keys, columns, types, is_change=False))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy(*keys).agg(F.max("v").alias("v"))


def merge_versions(state: DataFrame, more: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine two latest-version tables (from ``latest_versions``); the higher change wins."""
    return state.unionByName(more).groupBy(*keys).agg(F.max("v").alias("v"))


def current_rows(versions: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The live rows of a latest-version table: tombstones removed, values unpacked."""
    return versions.filter(F.col("v.is_delete") == 0).select(
        *[F.col(k) for k in keys], *[F.col(f"v.{c}").alias(c) for c in columns if c not in keys]
    )


def cdc_apply(
    snapshot: DataFrame | None, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Current state after applying ``changes`` to ``snapshot``; ``columns`` lists the output columns."""
    values = [c for c in columns if c not in keys]
    versions = latest_versions(snapshot, changes, keys, values)
    return current_rows(versions, keys, values).select(*columns)


def changes_as_of(changes: DataFrame, as_of) -> DataFrame:
    """Only the changes committed at or before ``as_of``."""
    return changes.filter(F.col("commit_time") <= F.lit(as_of).cast("timestamp"))


def merge_change_logs(old: DataFrame, new: DataFrame, cursor=0) -> DataFrame:
    """Carry over old-log rows past ``cursor`` (default zero) that the new log lacks.

    Rows match on (lsn, seq, op).  Each missing change is added once; it keeps
    the old values of columns whose name and type both match the new log and
    reads NULL elsewhere.  New-log rows are kept unchanged, replays included.
    """
    match = ["lsn", "seq", "op"]
    new_types = dict(new.dtypes)
    old_types = dict(old.dtypes)
    carried = (
        old.filter(F.col("lsn") > F.lit(cursor))
        .dropDuplicates(match)
        .join(new.select(*match).distinct(), match, "left_anti")
    )
    cols = [
        F.col(c) if old_types.get(c) == t else F.lit(None).cast(t).alias(c)
        for c, t in new.dtypes
    ]
    return new.unionByName(carried.select(*cols))


def state_timeline(snapshot: DataFrame, changes: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per key: (keys..., timeline), the key's states in time order.

    A state holds ``since`` (null for the snapshot), ``listed`` and ``columns``.  It is
    what ``cdc_apply`` gives for the changes committed until then, so a change that is
    committed late but lies early in the log changes nothing.
    """
    types = {**dict(snapshot.dtypes), **dict(changes.dtypes)}
    first = _versioned(snapshot, keys, columns, types, is_change=False).withColumn("since", F.lit(None).cast("timestamp"))
    later = _versioned(changes.withColumn("since", F.col("commit_time")), [*keys, "since"], columns, types, is_change=True)
    moments = first.unionByName(later).groupBy(*keys, "since").agg(F.max("v").alias("v"))
    until = Window.partitionBy(*keys).orderBy(F.asc_nulls_first("since"))
    states = moments.withColumn("v", F.max("v").over(until)).select(
        *keys, F.struct("since", (F.col("v.is_delete") == 0).alias("listed"), *[F.col(f"v.{c}").alias(c) for c in columns]).alias("state"))
    return states.groupBy(*keys).agg(F.sort_array(F.collect_list("state")).alias("timeline"))


def value_at(timeline: str, time: Column) -> Column:
    """The state of a timeline that holds at ``time``, null where the key was not listed then."""
    past = F.filter(timeline, lambda state: state["since"].isNull() | (state["since"] <= time))
    last = F.element_at(past, F.when(F.size(past) > 0, F.lit(-1)))
    return F.when(last["listed"], last)
