"""Point-in-time (as-of) join of facts to the dimension version valid at their time.

Spark has no interval join. For the usual short histories the join is an
equi-join on the business key with the validity test as a residual
condition: Catalyst plans a broadcast hash join when adaptive execution
measures the versions as small, and a sort-merge join otherwise, splitting
a hot key's facts across tasks. Keeping the key equality in the condition
is what keeps this from becoming a nested loop join. When some key has a
long history, facts and versions are instead merged per key in time order
and each fact takes the version in force by a forward fill, which never
pairs a fact with more than its own version.

Validity is half-open by default: a fact at exactly a version's end belongs
to the next version only, so no fact is ever counted twice. An open version
(NULL end) extends to ``as_of`` inclusive; later facts, and facts before a
key's first version, match nothing. ``bounds="closed"`` counts a version's end
instant as inside it as well.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequence import fill_forward, largest_group, with_neighbours

START = "valid_start_date"
END = "valid_end_date"


def validity(at: Column, start: Column, end: Column, as_of: Column, bounds: str = "half_open") -> Column:
    """True when instant ``at`` lies in the version interval [start, end)."""
    if bounds == "half_open":
        return (at >= start) & ((at < end) | (end.isNull() & (at <= as_of)))
    if bounds == "closed":
        return (at >= start) & (at <= F.coalesce(end, as_of))
    raise ValueError(f"bounds must be 'half_open' or 'closed', not {bounds!r}")


# Longest version history per key that the paired join may compare against.
MAX_VERSIONS_PAIRED = 256


def point_in_time_join(facts: DataFrame, versions: DataFrame, key: str, at: str, as_of: Column,
                       attributes: Mapping[str, str], bounds: str = "half_open",
                       how: str = "inner", max_versions: int | None = None) -> DataFrame:
    """Attach to each fact the listed version attributes in force at ``facts[at]``.

    ``attributes`` maps a version column to its output name. ``how`` is
    ``"inner"`` (unmatched facts dropped) or ``"left"`` (kept with NULLs).

    When every key has at most ``max_versions`` versions (measured), each
    fact is compared with its key's versions in an equi-join. Otherwise facts
    and versions are merged into one sequence per key and each fact takes the
    latest version started at or before it (a forward fill that splits hot
    keys across tasks), so work stays linear in facts plus versions.
    """
    limit = MAX_VERSIONS_PAIRED if max_versions is None else max_versions
    if largest_group(versions, key) > limit:
        return _merged_join(facts, versions, key, at, as_of, attributes, bounds, how)
    v = versions.select(F.col(key).alias("_v_key"), F.col(START).alias("_v_start"), F.col(END).alias("_v_end"),
                        *[F.col(src).alias(dst) for src, dst in attributes.items()])
    cond = (F.col(key) == F.col("_v_key")) & validity(F.col(at), F.col("_v_start"), F.col("_v_end"), as_of, bounds)
    return facts.join(v, cond, how).drop("_v_key", "_v_start", "_v_end")


def _merged_join(facts: DataFrame, versions: DataFrame, key: str, at: str, as_of: Column,
                 attributes: Mapping[str, str], bounds: str, how: str) -> DataFrame:
    names = list(attributes)
    with_prev = with_neighbours(versions.select(key, START, END, *names), key, START, [START, END, *names],
                                following=False, split=True)
    version = F.struct(F.col(START).alias("s"), F.col(END).alias("e"), *[F.col(n).alias(f"a_{i}")
                                                                        for i, n in enumerate(names)],
                       F.col(f"_prev_{START}").alias("ps"), F.col(f"_prev_{END}").alias("pe"),
                       *[F.col(f"_prev_{n}").alias(f"p_{i}") for i, n in enumerate(names)])
    fact = F.struct(*[F.col(c) for c in facts.columns])
    v_rows = with_prev.select(F.col(key).alias("_k"), F.col(START).alias("_t"), F.lit(0).alias("_kind"),
                              F.lit(None).cast(facts.select(fact.alias("f")).schema["f"].dataType).alias("_fact"),
                              version.alias("_ver"))
    f_rows = facts.select(F.col(key).alias("_k"), F.col(at).alias("_t"), F.lit(1).alias("_kind"), fact.alias("_fact"),
                          F.lit(None).cast(with_prev.select(version.alias("v")).schema["v"].dataType).alias("_ver"))
    merged = fill_forward(v_rows.unionByName(f_rows), "_k", ["_t", "_kind"], "_ver", "_in_force")
    found = merged.filter(F.col("_kind") == 1)
    t, cur = F.col("_t"), F.col("_in_force")
    current_ok = cur.isNotNull() & validity(t, cur["s"], cur["e"], as_of, bounds)
    previous_ok = (F.lit(bounds == "closed") & cur.isNotNull() & cur["ps"].isNotNull()
                   & (t == cur["s"]) & (cur["pe"] == t))
    chosen = F.filter(F.array(
        F.when(current_ok, F.struct(*[cur[f"a_{i}"].alias(f"a_{i}") for i in range(len(names))])),
        F.when(previous_ok, F.struct(*[cur[f"p_{i}"].alias(f"a_{i}") for i in range(len(names))]))),
        lambda m: m.isNotNull())
    if how == "left":
        chosen = F.when(F.size(chosen) > 0, chosen).otherwise(F.array(F.lit(None).cast(
            found.select(chosen.alias("c")).schema["c"].dataType.elementType)))
    elif how != "inner":
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    out = found.select("_fact", F.explode(chosen).alias("_m"))
    return out.select(*[F.col(f"_fact.{c}").alias(c) for c in facts.columns],
                      *[F.col(f"_m.a_{i}").alias(dst) for i, dst in enumerate(attributes.values())])
