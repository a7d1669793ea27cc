"""Key and lineage reconciliation between layers.

Set comparisons are written as one tagged union followed by one
aggregation on the key: a single shuffle with map-side partial aggregation,
and NULL keys group together, which gives the null-safe, distinct semantics
of SQL set operations without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow import feed
from ledgerflow.functions.text import normalize_required
from ledgerflow.operators import cleanse
from ledgerflow.workspace import new_run_dir, stage


def normalized_key(col: str = feed.KEY) -> Column:
    return normalize_required(F.col(col))


def keys_in_both(clean: DataFrame, rejected: DataFrame, key: str = feed.KEY) -> DataFrame:
    """Ids present in both outputs, with each side's row count.

    Rejected ids are normalised; missing ids are ignored.
    """
    tagged = clean.select(F.col(key).alias("k"), F.lit(True).alias("is_clean")).unionByName(
        rejected.select(normalized_key(key).alias("k"), F.lit(False).alias("is_clean"))
    )
    return (
        tagged.filter(F.col("k").isNotNull())
        .groupBy("k")
        .agg(
            F.count_if(F.col("is_clean")).alias("clean_rows"),
            F.count_if(~F.col("is_clean")).alias("rejected_rows"),
        )
        .filter((F.col("clean_rows") > 0) & (F.col("rejected_rows") > 0))
        .select(F.col("k").alias(key), "clean_rows", "rejected_rows")
    )


def keys_coverage(
    source: DataFrame, outputs: Sequence[DataFrame], key: str = feed.KEY
) -> DataFrame:
    """Ids lost (only in the source) or invented (only in the outputs).

    All ids are normalised; a missing id is one NULL value.
    """
    tagged = source.select(normalized_key(key).alias("k"), F.lit(1).alias("src"), F.lit(0).alias("out"))
    for out in outputs:
        tagged = tagged.unionByName(
            out.select(normalized_key(key).alias("k"), F.lit(0).alias("src"), F.lit(1).alias("out"))
        )
    return (
        tagged.groupBy("k")
        .agg(F.max("src").alias("src"), F.max("out").alias("out"))
        .filter(F.col("src") != F.col("out"))
        .select(
            F.col("k").alias(key),
            F.when(F.col("src") == 1, F.lit("lost")).otherwise(F.lit("invented")).alias("direction"),
        )
    )


def _raw_tuple() -> Column:
    return F.struct(*[F.col(c) for c in feed.FEED_NAMES])


def duplicate_keys(raw: DataFrame, key: str = feed.KEY) -> DataFrame:
    """Ids received more than once, with distinct versions, time range and files."""
    return (
        raw.select(normalized_key(key).alias("k"), _raw_tuple().alias("version"), "ingested_at", "source_file")
        .filter(F.col("k").isNotNull())
        .groupBy("k")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("version").alias("versions"),
            F.min("ingested_at").alias("first_ingested_at"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.count_distinct("source_file").alias("files"),
        )
        .filter(F.col("rows") >= 2)
        .withColumnRenamed("k", key)
    )


def first_and_last_versions(raw: DataFrame, key: str = feed.KEY) -> DataFrame:
    """Per id on two or more rows: the earliest and the latest received row.

    Ties on time are broken by the raw texts as a tuple, NULL lowest, which is
    how Spark orders structs; strings compare by code point.
    """
    order = F.struct("ingested_at", *[F.col(c) for c in feed.FEED_NAMES])
    return (
        raw.select(normalized_key(key).alias("k"), order.alias("o"))
        .filter(F.col("k").isNotNull())
        .groupBy("k")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("o").alias("first"), F.max("o").alias("last"))
        .filter(F.col("rows") >= 2)
    )


def resent_changes(raw: DataFrame, key: str = feed.KEY) -> DataFrame:
    """Fields whose raw text differs between an id's first and last version."""
    versions = first_and_last_versions(raw, key)
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"first.{c}").alias("old_value"),
                F.col(f"last.{c}").alias("new_value"),
            )
            for c in feed.FEED_NAMES
            if c != key
        ]
    )
    return (
        versions.select(F.col("k").alias(key), F.inline(changes))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def join_fanout(raw: DataFrame, key_expr: Column) -> DataFrame:
    """Size of an inner self-join on ``key_expr``, computed from key counts."""
    counts = raw.select(key_expr.alias("k")).filter(F.col("k").isNotNull()).groupBy("k").count()
    n = F.col("count")
    return counts.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(n > 1).alias("duplicated_keys"),
        F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).cast("long").alias("rows_on_duplicated_keys"),
        F.coalesce(F.sum(n * n), F.lit(0)).cast("long").alias("self_join_rows"),
    )


def row_digest(columns: Sequence[Column]) -> Column:
    """128 bits that stand for the values of ``columns``; equal values of one type have equal digests.

    Spark's hashes pass over NULLs, so which values are NULL is hashed as well.
    """
    values = [*columns, *[c.isNull() for c in columns]]
    return F.struct(F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))


def _of(columns: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in columns]


def _key_pairs(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, columns: Sequence[str]) -> DataFrame:
    """Per key: left rows, right rows, and pairs of them that agree on every column.

    Only keys and digests are shuffled.  Copies of a row collapse into a count
    first, so a key carried by a large share of the rows costs a few counts, not
    the square of its rows.
    """
    digest = row_digest(_of(columns)).alias("digest")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    tagged = left.select(left_key.alias("k"), digest, one.alias("nl"), none.alias("nr")).unionByName(
        right.select(right_key.alias("k"), digest, none.alias("nl"), one.alias("nr"))
    )
    return _agreement(tagged.filter(F.col("k").isNotNull()), "k")


def _agreement(tagged: DataFrame, *keys: str) -> DataFrame:
    """Sums of ``nl`` and ``nr`` for each key, and ``agree``: pairs with equal digests."""
    counts = [c for c in tagged.columns if c not in (*keys, "digest")]
    distinct = tagged.groupBy(*keys, "digest").agg(*[F.sum(c).alias(c) for c in counts])
    return distinct.groupBy(*keys).agg(F.sum(F.col("nl") * F.col("nr")).alias("agree"), *[F.sum(c).alias(c) for c in counts])


def pair_mismatches(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                    columns: Sequence[str]) -> DataFrame:
    """Per key and column, how many (left row, right row) pairs with that key
    differ null-safely in the column, without forming the pairs.

    Digests find the keys with differing pairs, and these keys are staged.  Whole
    rows are read again for them alone: as long as the list is short enough to be
    broadcast, no other row is shuffled.  Of a key's ``n_left * n_right`` pairs,
    those that agree on a column are the sum over its values of the two sides'
    counts multiplied.
    """
    n_pairs = F.col("nl") * F.col("nr")
    bad = _key_pairs(left, right, left_key, right_key, columns).filter(n_pairs > F.col("agree"))
    bad = stage(bad.select("k", n_pairs.alias("pairs")), new_run_dir(left.sparkSession, "differing-keys"))
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).isNull().alias("is_null"),
                F.coalesce(F.col(c).cast("string"), F.lit("")).alias("value"),
            )
            for c in columns
        ]
    )
    side = lambda df, key, nl: df.select(key.alias("k"), F.lit(nl).alias("nl"), F.lit(1 - nl).alias("nr"), *columns).join(bad, "k")
    per_value = (
        side(left, left_key, 1).unionByName(side(right, right_key, 0))
        .select("k", "pairs", "nl", "nr", F.inline(cells))
        .groupBy("k", "column_name", "is_null", "value")
        .agg(F.first("pairs").alias("pairs"), F.sum("nl").alias("nl"), F.sum("nr").alias("nr"))
    )
    return (
        per_value.groupBy("k", "column_name")
        .agg(F.first("pairs").alias("pairs"), F.sum(n_pairs).alias("agree"))
        .select("k", "column_name", (F.col("pairs") - F.col("agree")).alias("mismatched_pairs"))
        .filter(F.col("mismatched_pairs") > 0)
    )


def differing_pair_count(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                         columns: Sequence[str]) -> DataFrame:
    """One row ``violations``: (left, right) pairs with equal keys that differ
    null-safely in any of ``columns``, counted without forming the pairs."""
    per_key = _key_pairs(left, right, left_key, right_key, columns)
    return per_key.agg(
        F.coalesce(F.sum(F.col("nl") * F.col("nr") - F.col("agree")), F.lit(0)).cast("long").alias("violations")
    )


def split_audit(raw: DataFrame, clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row of counts that compare a published split with the raw feed, id by id.

    Every table is read once.  Its rows become narrow ones that hold an id, a
    digest and counts, and one grouping by id answers all questions together:

    * ``raw_rows``, ``clean_rows``, ``rejected_rows``
    * ``clean_repeats``, ``rejected_repeats``: rows beyond one for each id
    * ``shared_ids``: ids that are both clean and rejected
    * ``lost_ids``, ``invented_ids``: ids in the feed only, and in the split only
    * ``clean_differences``, ``rejected_differences``: pairs of a published and a
      raw row of one id of which the published values are not derived from the raw ones

    Ids compare normalised, but rejected rows pair with raw rows and repeat by
    their id text as received.
    """
    derived = cleanse.computed_once(
        cleanse.validate(raw).select(
            *[F.col(c).alias(f"raw_{c}") for c in REJECTED_LINEAGE_COLUMNS],
            *[c.alias(f"clean_{name}") for name, c in zip(feed.CLEAN_NAMES, cleanse.clean_columns())],
        )
    )

    def row(as_received: bool, key: Column, digest: Column, **counts: int) -> Column:
        numbers = [F.lit(counts.get(c, 0)).cast("long").alias(c) for c in ("nl", "nr", "n_other")]
        return F.struct(F.lit(as_received).alias("as_received"), key.alias("k"), digest.alias("digest"), *numbers)

    nothing = F.lit(None).cast("struct<a:bigint,b:bigint>")
    raw_key, own_key = F.col(f"raw_{feed.KEY}"), F.col(feed.KEY)
    tagged = [
        derived.select(F.inline(F.array(
            row(False, F.col(f"clean_{feed.KEY}"), row_digest(_of(f"clean_{c}" for c in feed.CLEAN_NAMES)), nr=1),
            row(True, raw_key, row_digest(_of(f"raw_{c}" for c in REJECTED_LINEAGE_COLUMNS)), nr=1),
        ))),
        clean.select(F.inline(F.array(row(False, own_key, row_digest(_of(feed.CLEAN_NAMES)), nl=1)))),
        rejected.select(F.inline(F.array(
            row(False, normalized_key(), nothing, n_other=1),
            row(True, own_key, row_digest(_of(REJECTED_LINEAGE_COLUMNS)), nl=1),
        ))),
    ]
    per_id = _agreement(tagged[0].unionByName(tagged[1]).unionByName(tagged[2]), "as_received", "k")
    normalised, known = ~F.col("as_received"), F.col("k").isNotNull()
    nl, nr, other = F.col("nl"), F.col("nr"), F.col("n_other")
    total = lambda where, value: F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("long")
    return per_id.agg(
        total(normalised, nr).alias("raw_rows"),
        total(normalised, nl).alias("clean_rows"),
        total(normalised, other).alias("rejected_rows"),
        (total(normalised, nl) - F.count_if(normalised & known & (nl > 0))).alias("clean_repeats"),
        total(~normalised & known & (nl > 0), nl - 1).alias("rejected_repeats"),
        F.count_if(normalised & known & (nl > 0) & (other > 0)).alias("shared_ids"),
        F.count_if(normalised & (nr > 0) & (nl + other == 0)).alias("lost_ids"),
        F.count_if(normalised & (nr == 0) & (nl + other > 0)).alias("invented_ids"),
        total(normalised & known, nl * nr - F.col("agree")).alias("clean_differences"),
        total(~normalised & known, nl * nr - F.col("agree")).alias("rejected_differences"),
    )


def derived_clean(raw: DataFrame) -> DataFrame:
    """The ten clean columns re-derived from every raw row."""
    return cleanse.validate(raw).select(*cleanse.clean_columns())


def derived_rejected(raw: DataFrame) -> DataFrame:
    """Raw texts and both missing flags re-derived from every raw row."""
    return cleanse.normalize(raw).select(*feed.FEED_NAMES, "signup_date_was_missing", "is_returned_was_missing")


REJECTED_LINEAGE_COLUMNS = [*feed.FEED_NAMES, "signup_date_was_missing", "is_returned_was_missing"]


def lineage_mismatches(clean: DataFrame, rejected: DataFrame, raw: DataFrame) -> DataFrame:
    """Keys and columns whose published value differs from re-derivation.

    Clean rows pair with raw rows of the same normalised id; rejected rows
    pair with raw rows of the same raw id text (NULL ids pair with nothing).
    """
    key = F.col(feed.KEY)
    clean_side = pair_mismatches(clean, derived_clean(raw), key, key, feed.CLEAN_NAMES)
    rejected_side = pair_mismatches(rejected, derived_rejected(raw), key, key, REJECTED_LINEAGE_COLUMNS)
    return clean_side.select(F.lit("clean").alias("side"), F.col("k").alias(feed.KEY), "column_name", "mismatched_pairs").unionByName(
        rejected_side.select(F.lit("rejected").alias("side"), F.col("k").alias(feed.KEY), "column_name", "mismatched_pairs")
    )


def _one_sided_digests(a: DataFrame, b: DataFrame) -> DataFrame:
    """(digest, in_a) of the distinct rows that only ``a`` or only ``b`` has, comparing all columns of ``a``."""
    digest = row_digest(_of(a.columns)).alias("digest")
    tagged = a.select(digest, F.lit(True).alias("in_a")).unionByName(b.select(digest, F.lit(False).alias("in_a")))
    found = tagged.groupBy("digest").agg(F.bool_or("in_a").alias("in_a"), F.bool_and("in_a").alias("only_a"))
    return found.filter(F.col("in_a") == F.col("only_a")).select("digest", "in_a")


def symmetric_difference_count(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: distinct rows only in ``a`` plus distinct rows only in ``b``.

    Rows compare on all columns, NULL equal to NULL.
    """
    return _one_sided_digests(a, b).agg(F.count(F.lit(1)).alias("violations"))


def one_sided_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows only in ``a`` (side ``left``) or only in ``b`` (``right``),
    comparing all columns with NULL equal to NULL.

    The digests found are staged, and whole rows are read again for them alone.
    """
    found = stage(_one_sided_digests(a, b), new_run_dir(a.sparkSession, "one-sided"))
    digest, columns = row_digest(_of(a.columns)).alias("digest"), [f"`{c}`" for c in a.columns]
    side = lambda df, in_a, name: df.select(digest, "*").join(found.where(F.col("in_a") == in_a), "digest").select(F.lit(name).alias("side"), *columns)
    return side(a, True, "left").unionByName(side(b, False, "right")).distinct()


def differing_rows(rows: DataFrame, reference: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The ``rows`` that differ in ``columns`` from some ``reference`` row of the same key.

    Adds ``differing_columns`` (in the order given), ``reference_rows`` with the
    key and how many of these are ``equal_rows``.  NULL equals NULL.  Rows are
    compared with the range of each column per key, so a key that repeats on
    both sides adds no pairs.
    """
    ranges = [f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.min, F.max, F.count)]
    per_key = reference.groupBy(key).agg(F.count(F.lit(1)).alias("reference_rows"), *ranges)
    copies = reference.groupBy(*[F.col(c).alias(f"same_{c}") for c in [key, *columns]]).agg(F.count(F.lit(1)).alias("equal_rows"))
    found = rows.join(per_key, key)
    equal = F.lit(True)
    for c in [key, *columns]:
        equal = equal & F.col(c).eqNullSafe(F.col(f"same_{c}"))
    agrees = lambda c: F.when(F.col(c).isNull(), F.col(f"count_{c}") == 0).otherwise(
        (F.col(f"count_{c}") == F.col("reference_rows")) & (F.col(f"min_{c}") == F.col(c)) & (F.col(f"max_{c}") == F.col(c)))
    differing = F.array_compact(F.array(*[F.when(~F.coalesce(agrees(c), F.lit(False)), F.lit(c)) for c in columns]))
    return (
        found.withColumn("differing_columns", differing)
        .filter(F.size("differing_columns") > 0)
        .join(copies, equal, "left")
        .select(*rows.columns, "differing_columns", "reference_rows", F.coalesce("equal_rows", F.lit(0)).alias("equal_rows"))
    )
