"""Keyed merges and row-level changes as pure DataFrame functions.

Each function maps a table's current rows to its next rows; saving them is a separate step
(:mod:`gridline.tables`). Keys compare with plain equality, so a row with a null in any key
column never matches and is inserted again by every merge that carries it.

Two families are offered:

* single-step merges (:func:`upsert_all`, :func:`upsert_columns`, :func:`insert_missing`) that
  apply one source batch to a target, raising on an ambiguous match; and
* replays (:func:`replay_upserts`, :func:`replay_column_upserts`) that compute, in one pass,
  the result of applying a whole sequence of batches in order. A replay is what a rebuild or a
  catch-up load runs: one shuffle on the merge key instead of one merge job per batch. Batches
  that a sequential load would reject as ambiguous are detected first and skipped.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

W = "_w"          # number of identical copies a row stands for
BASE = ""         # batch value of a stored state a replay continues from; sorts first
FROM = "_from"    # batch that wrote the row version
TO = "_to"        # batch that replaced it; null while current

# Copies of one row are generated in chunks of at most this many, so no array grows with
# the number of copies.
EXPAND_CHUNK = 100_000
# Rows of one key from which copies are folded before rows are brought together by key.
MANY_ROWS = 10_000
# Keys that are few enough to send to every task.
FEW_KEYS = 100_000


def any_null(keys: Sequence[str]) -> Column:
    return functools.reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


AMBIGUOUS = "ambiguous merge"


def is_ambiguous_merge(error: BaseException) -> bool:
    """True when ``error`` is the failure raised by evaluating an ambiguous merge."""
    return AMBIGUOUS in str(error)


def _ambiguity_guard(n: Column, matched: Column) -> Column:
    """Filter that raises when a matched target row has more than one source row.

    It refers to both join sides (``matched`` tests a target-side window count, which the
    optimizer cannot fold or infer), so it cannot be pushed below the join onto unmatched
    source rows.
    """
    return F.when((n > 1) & matched, F.raise_error(F.concat(
        F.lit(AMBIGUOUS + ": "), n.cast("string"),
        F.lit(" source rows match one target row")))).otherwise(F.lit(True))


def upsert_all(target: DataFrame | None, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``: matched rows take every source column.

    Unmatched source rows are all inserted (repeats too), unmatched target rows stay, nothing
    is deleted, source nulls overwrite target values. With no target the source becomes the
    table. Evaluating the result raises if a target row is matched by two or more source rows.
    """
    keys = list(keys)
    if target is None:
        return source
    cols = target.columns
    source = source.select(*cols)
    matched = _matched_keys(target, source, keys)
    # Each matched key has exactly one source row (else the guard raised); it replaces every
    # stored copy, so it is repeated as many times as the target held the key.
    replaced = expand(source.join(matched, keys, "inner").select(*cols, F.col("_t").alias(W)))
    kept = target.join(matched.select(*keys), keys, "left_anti")
    inserted = source.join(matched.select(*keys), keys, "left_anti")
    return kept.select(*cols).unionByName(replaced).unionByName(inserted.select(*cols))


def _matched_keys(target: DataFrame, source: DataFrame, keys: list) -> DataFrame:
    """Keys present on both sides with the target's copy count ``_t``.

    Both sides are reduced to one row per key by grouped counts (combined map-side, so a key
    with very many copies costs one row per task), then joined. Evaluation raises when a
    matched key has more than one source row.
    """
    t = target.where(~any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_t"))
    s = source.where(~any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return (t.join(s, keys, "inner").where(_ambiguity_guard(F.col("_n"), F.col("_t") > 0))
            .select(*keys, "_t"))


def is_ambiguous(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> bool:
    """True when some target row would be matched by two or more source rows (one query over
    grouped key counts)."""
    keys = list(keys)
    t = target.where(~any_null(keys)).select(*keys).distinct()
    s = (source.where(~any_null(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
         .where(F.col("_n") > 1))
    return s.join(t, keys, "left_semi").limit(1).count() > 0


def upsert_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                   update: Sequence[str], insert: Sequence[str], now,
                   created: str = "createdDate", updated: str = "updatedDate") -> DataFrame:
    """Merge that changes only ``update`` columns on a match and stamps ``updated`` with ``now``.

    A matched row takes the listed columns from the source and ``updated = now`` even when
    nothing differs; its other columns stay. An unmatched source row is inserted with the
    ``insert`` columns, ``created = now`` and nulls elsewhere. Unmatched target rows stay.
    Evaluation raises when two source rows match one target row.
    """
    keys, update, insert = list(keys), list(update), list(insert)
    now_col = F.lit(now)
    cols = target.columns
    types = dict(target.dtypes)
    matched = _matched_keys(target, source, keys)
    s = source.join(matched.select(*keys), keys, "inner").select(
        *keys, *[F.col(u).alias(f"_s_{u}") for u in update])
    changed = (target.join(s, keys, "inner")
               .select(*[F.col(f"_s_{c}").cast(types[c]).alias(c) if c in update
                         else (now_col.cast(types[c]).alias(c) if c == updated else F.col(c))
                         for c in cols]))
    kept = target.join(matched.select(*keys), keys, "left_anti")
    new = source.join(matched.select(*keys), keys, "left_anti")
    inserted = new.select(*[
        F.col(c).cast(types[c]).alias(c) if c in insert
        else (now_col.cast(types[c]).alias(c) if c == created else F.lit(None).cast(types[c]).alias(c))
        for c in cols])
    return kept.select(*cols).unionByName(changed).unionByName(inserted)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: add source rows whose key equals no target key; targets untouched."""
    keys = list(keys)
    cols = target.columns
    tkeys = target.select(*keys).where(~any_null(keys)).distinct()
    return target.unionByName(source.join(tkeys, keys, "left_anti").select(*cols))


def update_where(target: DataFrame, condition: Column | str, assignments: dict) -> DataFrame:
    """Rewrite columns where ``condition`` is true; expressions see the old row.

    Rows where the condition is false or null keep every value. Each new value is cast back to
    its column's type, as writing into the table would.
    """
    cond = F.expr(condition) if isinstance(condition, str) else condition
    types = dict(target.dtypes)
    out = []
    for c in target.columns:
        if c in assignments:
            v = assignments[c]
            v = F.expr(v) if isinstance(v, str) else v
            out.append(F.when(F.coalesce(cond, F.lit(False)), v.cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return target.select(*out)


def delete_where(target: DataFrame, condition: Column | str) -> DataFrame:
    """Remove rows where ``condition`` is true; a null condition keeps the row."""
    cond = F.expr(condition) if isinstance(condition, str) else condition
    return target.where(~F.coalesce(cond, F.lit(False)))


def affected_groups(df: DataFrame, changed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of ``df``, from any batch, whose group a change touched.

    The touched group values stay a DataFrame (a semi join), so nothing is collected to the
    driver however many groups a batch touches. A null group value matches nothing.
    """
    keys = list(keys)
    return df.join(changed.select(*keys).distinct(), keys, "left_semi")


# --------------------------------------------------------------------------------------------
# Replays of many batches


def collapse(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Fold identical rows into one with a copy count ``_w`` (map-side partial aggregation,
    so a row repeated millions of times is reduced before any shuffle)."""
    cols = [c for c in df.columns if c != weight]
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*cols).agg(agg.cast("long").alias(W))


def with_copies(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Name the copy count ``_w`` without folding rows: each stands for itself, or for ``weight`` copies."""
    return df.withColumn(W, F.lit(1).cast("long")) if weight is None else df.withColumnRenamed(weight, W)


def expand(df: DataFrame, weight: str = W) -> DataFrame:
    """Turn a copy count back into repeated rows (inverse of :func:`collapse`).

    One pass with two generators: a count is cut into chunks of at most
    :data:`EXPAND_CHUNK` copies, and each chunk is generated on its own, so no array grows
    with the count and the upstream plan is evaluated once.
    """
    cols = [c for c in df.columns if c != weight]
    n = F.col(weight)
    chunks = F.sequence(F.lit(0).cast("long"), ((n - 1) / EXPAND_CHUNK).cast("long"))
    size = F.least(F.lit(EXPAND_CHUNK).cast("long"), n - F.col("_chunk") * EXPAND_CHUNK).cast("int")
    return (df.where(n > 0)
            .select(*cols, n, F.explode(chunks).alias("_chunk"))
            .select(*cols, F.explode(F.array_repeat(F.lit(0), size)).alias("_x"))
            .drop("_x"))


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the session's checkpoint folder (eagerly) and continue from it.

    Used where one intermediate result feeds both a decision (an action) and the main plan:
    the rows are computed once, lineage is cut, and a lost executor re-reads the shared copy
    instead of recomputing upstream loads.
    """
    from gridline.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def rejected_batches(rows: DataFrame, keys: Sequence[str], batch: str, weight: str | None = None) -> list:
    """Batches a sequential keyed merge would reject as ambiguous (see :func:`check_batches`)."""
    return check_batches(rows, keys, batch, weight)[0]


def check_batches(rows: DataFrame, keys: Sequence[str], batch: str, weight: str | None = None) -> tuple[list, bool]:
    """The batches a sequential keyed merge would reject, and whether some key has very many rows.

    A batch fails when two or more of its rows carry a key that an earlier accepted batch
    already stored. Only ``keys``, ``batch`` and ``weight`` are read, so a scan behind ``rows``
    leaves all other columns out. Such a key has three rows at least, and more rows than batches; the
    batches are told apart for these keys alone. Whether a batch fails depends only on earlier
    batches, so iterating from "none fail" reaches the sequential answer; in practice no key
    qualifies or one pass decides it. The result is one value per rejected batch.
    """
    keys = list(keys)
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    rows = rows.where(~any_null(keys))
    # Each batch sets one of 64 bits: a number of fixed size, and never more bits than batches.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(batch), F.lit(64)).cast("int"))
    counted = rows.groupBy(*keys).agg(n.alias("_n"), F.count(F.lit(1)).alias("_rows"), F.bit_or(bit).alias("_seen"))
    several, many = (F.col("_n") >= 3) & (F.col("_n") > F.bit_count("_seen")), F.col("_rows") > MANY_ROWS
    noted = counted.where(several | many).select(*keys, several.alias("_several"), many.alias("_many")).persist()
    try:
        repeated, found = noted.agg(F.bool_or("_many"), F.count_if("_several")).first()
        failed = _failed_batches(rows, noted.where("_several").select(*keys), found, keys, batch, n) if found else []
        return failed, bool(repeated)
    finally:
        noted.unpersist()


def _failed_batches(rows: DataFrame, several: DataFrame, found: int, keys: list, batch: str, n: Column) -> list:
    """The rejected batches, where only the ``found`` keys of ``several`` can make one fail."""
    per_batch = (rows.join(F.broadcast(several) if found <= FEW_KEYS else several, keys, "left_semi")
                 .groupBy(*keys, batch).agg(n.alias("_n")))
    repeats = F.max(F.when(F.col("_n") >= 2, F.col(batch)))
    suspects = (per_batch.groupBy(*keys).agg(F.min(batch).alias("_first"), repeats.alias("_again"))
                .where(F.col("_again") > F.col("_first")).select(*keys))
    if suspects.isEmpty():
        return []
    cand = per_batch.join(suspects, keys, "left_semi").persist()
    wk = Window.partitionBy(*keys)
    try:
        failed: list = []
        while True:
            ok = ~F.col(batch).isin(failed) if failed else F.lit(True)
            first = F.min(F.when(ok, F.col(batch))).over(wk)
            bad = (cand.withColumn("_first", first)
                   .where((F.col("_n") >= 2) & (F.col(batch) > F.col("_first")))
                   .select(batch).distinct())
            new = sorted(r[0] for r in bad.collect())
            if new == failed:
                return failed
            failed = new
    finally:
        cand.unpersist()


def with_base(batches: DataFrame, base: DataFrame | None, batch: str, weight: str | None) -> DataFrame:
    """Put a stored table in front of new batches as batch :data:`BASE`.

    Continuing a replay from the table as it stands equals replaying every batch from the
    start: stored copies of a key behave like the rows of the batch that first inserted it.
    """
    if base is None:
        return batches
    b = base.withColumn(batch, F.lit(BASE))
    if weight is not None and weight not in base.columns:
        b = b.withColumn(weight, F.lit(1).cast("long"))
    return b.select(*batches.columns).unionByName(batches)


def replay_upserts(batches: DataFrame, keys: Sequence[str], batch: str = "file_date",
                   weight: str | None = None, base: DataFrame | None = None,
                   unique_rows: bool = False, rejected: Sequence | None = None,
                   together: str | None = None) -> DataFrame:
    """History of a table built by merging every batch in ascending ``batch`` order.

    Equivalent to starting from an empty table and applying :func:`upsert_all` once per batch,
    where a rejected (ambiguous) batch leaves the table unchanged. Returns one row per applied
    row version: the business columns, ``_w`` (copies), ``_from`` (batch that wrote it) and
    ``_to`` (batch that replaced it, null while current). Use :func:`state_at` for the table
    as it stood after any batch.

    Copies are folded first where some key has very many rows; else whole rows are shuffled once
    only. ``rejected`` names the rejected batches where they are known, and ``unique_rows`` then
    states that no key has very many rows. Otherwise both are found from keys alone, before the one
    pass over whole rows. Nothing is written.

    ``together`` names a key column whose equal values end in one place, so later groupings that
    contain it need no further shuffle. Its values must be many, each with few rows.

    Semantics per key: the first batch carrying the key inserts all of its rows (c copies); each
    later accepted batch carries exactly one row for the key, which replaces every stored copy,
    so the table then holds c copies of it. Rows with a null key are only ever inserted.
    """
    keys = list(keys)
    rows = with_base(batches, base, batch, weight)
    if rejected is None:
        failed, repeated = check_batches(rows, keys, batch, weight)
        unique_rows = not repeated
    else:
        failed = list(rejected)
    if failed:
        rows = rows.where(~F.col(batch).isin(failed))
    if unique_rows:
        rows = with_copies(rows, weight)
    else:
        rows = collapse(rows, weight)
    nk = any_null(keys)
    b = F.col(batch)
    columns = [c for c in batches.columns if c != weight]
    if together is not None:
        # Rows with a null key match no other batch, so each batch has its own groups of them.
        return _row_versions(rows.repartition(together).withColumn("_alone", F.when(nk, b)), [*keys, "_alone"], b, columns)
    loose = rows.where(nk).select(*columns, W, b.alias(FROM), F.lit(None).cast(batches.schema[batch].dataType).alias(TO))
    return _row_versions(rows.where(~nk), keys, b, columns).unionByName(loose)


def _row_versions(rows: DataFrame, keys: list, b: Column, columns: list) -> DataFrame:
    """The versions that rows of accepted batches ``b`` make, for groups of equal ``keys``."""
    # One ordering for every window function, so each partition is sorted once.
    wo = Window.partitionBy(*keys).orderBy(b)
    wk = wo.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    keyed = (rows.withColumn("_first", F.min(b).over(wk))
             .withColumn("_second", F.min(F.when(b != F.col("_first"), b)).over(wk))
             .withColumn("_c", F.sum(F.when(b == F.col("_first"), F.col(W))).over(wk))
             .withColumn("_lead", F.lead(b).over(wo)))
    first = b == F.col("_first")
    return keyed.select(
        *columns,
        F.when(first, F.col(W)).otherwise(F.col("_c")).alias(W),
        b.alias(FROM),
        F.when(first, F.col("_second")).otherwise(F.col("_lead")).alias(TO))


def state_at(history: DataFrame, at=None) -> DataFrame:
    """Rows current after batch ``at`` (after the last batch when None), still collapsed."""
    if at is None:
        return history.where(F.col(TO).isNull()).drop(FROM, TO)
    a = F.lit(at)
    return history.where((F.col(FROM) <= a) & (F.col(TO).isNull() | (F.col(TO) > a))).drop(FROM, TO)


def replay_column_upserts(batches: DataFrame, keys: Sequence[str], update: Sequence[str],
                          now, batch: str = "file_date", weight: str | None = None,
                          created: str = "created_date", updated: str = "updated_date",
                          base: DataFrame | None = None, rejected: Sequence | None = None) -> DataFrame:
    """Final table of merging every batch in order with :func:`upsert_columns` semantics.

    Per key, the rows of the first batch carrying it are the stored rows; they keep their own
    columns except ``update``, which take the values of the latest accepted batch carrying the
    key. ``created`` is ``now``; ``updated`` is ``now`` once any later batch matched, else null.
    Returns collapsed rows (``_w`` copies).
    """
    keys, update = list(keys), list(update)
    if base is not None:
        # Stored rows keep their stamps; new batches bring none yet.
        batches = batches.withColumns({created: F.lit(None).cast("timestamp"),
                                       updated: F.lit(None).cast("timestamp")})
    rows = with_base(batches, base, batch, weight)
    failed, repeated = check_batches(rows, keys, batch, weight) if rejected is None else (list(rejected), True)
    if failed:
        rows = rows.where(~F.col(batch).isin(failed))
    rows = collapse(rows, weight) if repeated else with_copies(rows, weight)
    cols = [c for c in batches.columns if c not in (weight, batch, created, updated)]
    nk = any_null(keys)
    b = F.col(batch)
    wk = Window.partitionBy(*keys)
    keyed = (rows.where(~nk)
             .withColumn("_first", F.min(b).over(wk))
             .withColumn("_last", F.max(b).over(wk)))
    for u in update:
        keyed = keyed.withColumn(f"_u_{u}", F.max_by(F.col(u), b).over(wk))
    changed = F.col("_last") != F.col("_first")
    stored = b == F.lit(BASE)
    created_col = (F.when(stored, F.col(created)).otherwise(F.lit(now)) if created in rows.columns
                   else F.lit(now))
    old_updated = F.col(updated) if updated in rows.columns else F.lit(None)
    keyed = keyed.where(b == F.col("_first")).select(
        *[F.when(changed, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in update else F.col(c)
          for c in cols],
        created_col.cast("timestamp").alias(created),
        F.when(changed, F.lit(now)).otherwise(old_updated).cast("timestamp").alias(updated),
        W)
    loose = rows.where(nk).select(*cols, created_col.cast("timestamp").alias(created),
                                  old_updated.cast("timestamp").alias(updated), W)
    return keyed.unionByName(loose)
