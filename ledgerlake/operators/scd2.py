"""Type 2 slowly changing dimensions built from a feed of recorded states.

A change feed row says "from ``changed_at`` on, this key has these
attributes". The dimension keeps one row per version with a validity interval
``[valid_start_date, valid_end_date)``; the last version of a key is open
(NULL end). Rules, applied to a whole feed at once:

* copies (same sequence number) count once;
* of several rows of one key at one instant, the latest arrival wins;
* a row equal to the previous row of its key (NULL equals NULL) is not a
  change and is dropped; a return to earlier values is a new version;
* each version ends where the next one starts, so versions of a key never
  overlap and leave no gap.

The surrogate ``id`` of a version is the sequence number of the change that
opened it: unique, stable when the dimension is rebuilt, and new versions
added later never collide with existing ids.

Previous and next states come from :func:`~ledgerlake.operators.sequence.with_neighbours`,
a per-key window when the largest key is measured small and a segmented one
that splits a hot key across tasks otherwise; the per-instant winner is an
aggregation that combines map-side, so repeated rows shrink before the
shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import null_safe_equal
from .asof import END, START
from .sequence import needs_split, with_neighbours


def latest_per_instant(changes: DataFrame, key: str, attributes: Sequence[str], changed_at: str,
                       seq: str) -> DataFrame:
    """One row per (key, changed_at): the one with the largest ``seq``."""
    winner = F.max(F.struct(seq, *attributes)).alias("_w")
    return (changes.groupBy(key, changed_at).agg(winner)
            .select(key, changed_at, F.col(f"_w.{seq}").alias(seq),
                    *[F.col(f"_w.{a}").alias(a) for a in attributes]))


def _versions_from_states(states: DataFrame, key: str, attributes: Sequence[str], changed_at: str, seq: str,
                          id_col: str) -> DataFrame:
    """Turn time-ordered states (one per key and instant) into versions."""
    attributes = list(attributes)
    # Versions of a key are a subset of its states, so one measurement serves both passes.
    split = needs_split(states, key)
    prev = with_neighbours(states, key, changed_at, [changed_at, *attributes], following=False, split=split)
    unchanged = F.col(f"_prev_{changed_at}").isNotNull() & null_safe_equal(
        [F.col(a) for a in attributes], [F.col(f"_prev_{a}") for a in attributes])
    starts = prev.filter(~unchanged).select(seq, key, *attributes, changed_at)
    ends = with_neighbours(starts, key, changed_at, [changed_at], previous=False, split=split)
    return ends.select(
        F.col(seq).alias(id_col), key, *attributes,
        F.col(changed_at).alias(START),
        F.col(f"_next_{changed_at}").alias(END),
    )


def build_history(changes: DataFrame, key: str, attributes: Sequence[str], changed_at: str = "changed_at",
                  seq: str = "change_id", id_col: str = "id") -> DataFrame:
    """Build a type 2 dimension from every recorded state of every key."""
    states = latest_per_instant(changes.dropDuplicates([seq]), key, attributes, changed_at, seq)
    return _versions_from_states(states, key, attributes, changed_at, seq, id_col)


def open_versions(dim: DataFrame) -> DataFrame:
    """The open (current) version of every key.

    Each key has exactly one version with a NULL end, the one with the latest
    start, so a filter suffices and no shuffle is needed.
    """
    return dim.filter(F.col(END).isNull())


def versions_as_of(dim: DataFrame, at: Column) -> DataFrame:
    """The version of every key in force at instant ``at`` (keys starting later are absent)."""
    return dim.filter((F.col(START) <= at) & (F.col(END).isNull() | (F.col(END) > at)))


@dataclass
class HistoryUpdate:
    """Result of :func:`apply_changes`: the new dimension and the rejected late changes."""

    dimension: DataFrame
    rejected: DataFrame


def rejected_changes(dim: DataFrame, batch: DataFrame, key: str, attributes: Sequence[str],
                     changed_at: str = "changed_at") -> DataFrame:
    """Late rows of ``batch`` that contradict the history in ``dim``, each with its ``reason``.

    A row is late if its key has an open version that starts at or after it. It
    repeats history, and is not returned, when its attributes equal those of
    the version in force at its instant.
    """
    opens = open_versions(dim).select(key, F.col(START).alias("_open_start"))
    late = batch.join(opens, key).filter(F.col(changed_at) <= F.col("_open_start"))
    in_force = dim.select(F.col(key).alias("_v_key"), F.col(START).alias("_v_start"), F.col(END).alias("_v_end"),
                          *[F.col(a).alias(f"_v_{a}") for a in attributes])
    matched = late.join(in_force, (F.col(key) == F.col("_v_key")) & (F.col(changed_at) >= F.col("_v_start"))
                        & (F.col("_v_end").isNull() | (F.col(changed_at) < F.col("_v_end"))), "left")
    replay = F.col("_v_key").isNotNull() & null_safe_equal([F.col(a) for a in attributes],
                                                           [F.col(f"_v_{a}") for a in attributes])
    return (matched.filter(~replay)
            .select(*batch.columns,
                    F.when(F.col("_v_key").isNull(), F.lit("before_first_version"))
                    .otherwise(F.lit("contradicts_history")).alias("reason")))


def apply_changes(dim: DataFrame, batch: DataFrame, key: str, attributes: Sequence[str],
                  changed_at: str = "changed_at", seq: str = "change_id", id_col: str = "id") -> HistoryUpdate:
    """Apply a later batch of changes to an existing dimension.

    For a key whose open version starts at ``s``:

    * a change after ``s`` is applied with the build rules, closing the open
      version and opening new ones;
    * a change at or before ``s`` is a replay when it equals the version in
      force at its instant and is ignored; otherwise it contradicts history
      and is rejected, as is a change before the key's first version.

    Keys new to the dimension are built from their changes. Closed versions
    and existing ids are left untouched.
    """
    attributes = list(attributes)
    batch = batch.dropDuplicates([seq])
    opens = open_versions(dim).select(key, F.col(START).alias("_open_start"))
    routed = batch.join(opens, key, "left")

    fresh_keys = routed.filter(F.col("_open_start").isNull()).drop("_open_start")
    later = routed.filter(F.col(changed_at) > F.col("_open_start")).drop("_open_start")
    rejected = rejected_changes(dim, batch, key, attributes, changed_at)

    # Later changes: continue each key's history from its open version.
    touched = later.select(key).distinct()
    current = open_versions(dim).join(touched, key, "left_semi")
    current_state = current.select(key, F.col(START).alias(changed_at), F.col(id_col).alias(seq), *attributes)
    later_states = latest_per_instant(later, key, attributes, changed_at, seq)
    continued = _versions_from_states(current_state.unionByName(later_states), key, attributes, changed_at,
                                      seq, id_col)

    untouched = dim.join(touched, key, "left_anti").unionByName(dim.filter(F.col(END).isNotNull()).join(
        touched, key, "left_semi"))
    fresh = build_history(fresh_keys, key, attributes, changed_at, seq, id_col)
    new_dim = untouched.unionByName(continued.select(*dim.columns)).unionByName(fresh.select(*dim.columns))
    return HistoryUpdate(dimension=new_dim, rejected=rejected)
