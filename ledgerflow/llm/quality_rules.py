"""Quality rules: length, repetition and the perplexity of a language model.

The model is an interpolated modified Kneser-Ney model of byte sequences up to
length ``ORDER``.  Spark counts the sequences of the whole corpus and keeps all
of them in a table with their costs in bits.

Most places of a text hold a frequent sequence.  Those that make up at least
one in ``2**FREQUENT_BITS`` places of the corpus, so that many at most, go to
every task as sorted arrays.  The others are joined to the table; as each of
them is rare, no join key is hot.

A language's texts have typical bits per byte.  Texts far above are noise or
another language, texts far below repeat themselves; both are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.hashing import U64, Slice, slices
from ledgerflow.llm.statistics import text_counts
from ledgerflow.llm.storage import settle

ORDER = 5
FREQUENT_BITS = 22
#: The band of a language reaches this many interquartile ranges beyond its quartiles,
#: and further for short texts, whose mean varies more: twice as far at a third of ``STEADY_WORDS``.
REACH = 3.0
STEADY_WORDS = 400

Batches = Iterator[pa.RecordBatch]


def _sequences(part: Slice) -> np.ndarray:
    """The ``ORDER`` bytes up to each place as one number; places before the text are 0."""
    found = np.zeros(len(part.data), np.uint64)
    begin, end = part.offsets[:-1], part.offsets[1:]
    for back in range(min(ORDER, len(found))):
        byte = np.zeros(len(found), np.uint64)
        byte[back:] = part.data[: len(found) - back]
        for i in range(back):
            byte[(begin + i)[begin + i < end]] = 0
        found |= byte << U64(8 * back)
    return found


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[heads], np.add.reduceat(counts[order], heads)


def _count(batches: Batches) -> Batches:
    """(gram, n) of a partition; sent on whenever many have gathered."""
    parts, held = [], 0
    for batch in batches:
        for part in slices(batch.column("text")):
            if not len(part.data):
                continue
            parts.append(np.unique(_sequences(part), return_counts=True))
            held += len(parts[-1][0])
            if held > 3_000_000:
                parts = [_merge(parts)]
                held = len(parts[0][0])
                if held > 2_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in parts[0]], ["gram", "n"])
                    parts, held = [], 0
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in _merge(parts)], ["gram", "n"])


def _known_bits(part: Slice, keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """The summed bits of each text's sequences that are in ``keys``, and a list of its others."""
    rows = np.repeat(np.arange(part.n), np.diff(part.offsets))
    found = _sequences(part)
    if len(keys):
        order = np.argsort(found)  # neighbouring look-ups are much faster
        found, rows = found[order], rows[order]
        at = np.minimum(np.searchsorted(keys, found), len(keys) - 1)
        known = keys[at] == found
        total = np.bincount(rows[known], weights=bits[at[known]], minlength=part.n)
        found, rows = found[~known], rows[~known]
    else:
        total = np.zeros(part.n)
    others = found[np.argsort(rows, kind="stable")].view(np.int64)
    ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=part.n))])
    return total, pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(others))


def _discount(n: Column, seen: dict[int, int]) -> Column:
    """The modified Kneser-Ney discounts for counts of 1, 2 and more, from how many sequences were seen 1 to 4 times."""
    one, two, three, four = (seen.get(i, 0) for i in (1, 2, 3, 4))
    y = one / (one + 2 * two) if one else 0.5
    least = [max(0.1, min(i, i - (i + 1) * y * more / few if few else 0.5 * i)) for i, few, more in ((1, one, two), (2, two, three), (3, three, four))]
    return F.when(n == 1, least[0]).when(n == 2, least[1]).otherwise(least[2])


def sequence_bits(documents: DataFrame) -> DataFrame:
    """(gram, n, bits) of every sequence in the texts: how often it occurs, and what its last byte costs after the others.

    A sequence is a number whose lowest byte is the last; places before a text are 0.
    """
    counts = [settle(documents.select("text").mapInArrow(_count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))]
    for order in range(ORDER - 1, 0, -1):
        # A shorter sequence counts once for each byte that comes before it.
        counts.insert(0, settle(counts[0].groupBy(_last(order)).agg(F.count("*").alias("n"))))
    shorter = None
    for order, table in enumerate(counts, 1):
        seen = {r["n"]: r["k"] for r in table.where("n <= 4").groupBy("n").agg(F.count("*").alias("k")).collect()}
        after = Window.partitionBy(F.shiftright("gram", 8))  # at most 256 rows
        discount, total = _discount(F.col("n"), seen), F.sum("n").over(after)
        table = table.select("gram", "n", ((F.col("n") - discount) / total).alias("own"), (F.sum(discount).over(after) / total).alias("left"))
        if shorter is None:
            table = table.withColumn("less", F.lit(1 / 256))
        else:
            table = table.join(shorter.select(F.col("gram").alias("end"), F.col("p").alias("less")), _last(order - 1) == F.col("end"))
        shorter = table.select("gram", "n", (F.col("own") + F.col("left") * F.col("less")).alias("p"))
    return settle(shorter.select("gram", "n", (-F.log2("p")).alias("bits")))


def _last(order: int) -> Column:
    return F.col("gram").bitwiseAND((1 << 8 * order) - 1).alias("gram")


def apply_quality_rules(documents: DataFrame) -> DataFrame:
    """Judge every whole text by the rules.

    ``documents`` has ``doc_id``, ``text`` and ``lang``.  A text fails the base
    rules with fewer than 10 words, or if over 20 % of its words lie in
    windows of five words that it has more than once.  Of the others, those
    outside their language's band of bits per byte are rejected.  A null
    ``lang`` is a language of its own, and a null text is empty.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, bits_per_byte, kept).
    """
    model = sequence_bits(documents)
    places = model.agg(F.sum("n")).first()[0] or 0
    frequent = model.where(F.col("n") * (1 << FREQUENT_BITS) >= places).select("gram", "bits").toArrow().sort_by("gram")
    shared = documents.sparkSession.sparkContext.broadcast([frequent.column("gram").to_numpy().astype(np.uint64), frequent.column("bits").to_numpy()])
    names = {"n_words": "words", "word_chars": "word_chars", "n_symbols": "symbols", "n_dup_lines": "dup_lines", "n_repeat_words": "repeat_words"}

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for part in slices(batch.column("text")):
                counts = text_counts(part)
                own = [batch.column(x).slice(part.first, part.n) for x in ("doc_id", "lang")]
                known, others = _known_bits(part, *shared.value)
                columns = [*own, *(pa.array(counts[x]) for x in names.values()), pa.array(np.diff(part.offsets).astype(np.int64)), pa.array(known), others]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang", *names, "bytes", "known", "others"])

    schema = f"doc_id long, lang string, {', '.join(f'{x} long' for x in names)}, bytes long, known double, others array<long>"
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    found = documents.select("doc_id", F.col("lang").cast("string"), "text").mapInArrow(run, schema)
    found = settle(found.withColumns({"base_failed": failed, "row": F.monotonically_increasing_id()}))
    others = found.select("row", F.explode("others").alias("gram")).join(model, "gram").groupBy("row").agg(F.sum("bits").alias("rest"))
    bits = (F.col("known") + F.coalesce("rest", F.lit(0.0))) / F.greatest("bytes", F.lit(1))
    found = settle(found.drop("others").join(others, "row", "left").withColumn("bits_per_byte", bits))
    quartiles = found.where("not base_failed").groupBy("lang").agg(F.percentile_approx("bits_per_byte", [0.25, 0.75], 1000).alias("q"))
    low, high = F.col("q")[0], F.col("q")[1]
    bands = quartiles.select(F.col("lang").alias("of"), low.alias("low"), high.alias("high"), (REACH * (high - low)).alias("reach"))
    judged = found.join(bands, F.col("lang").eqNullSafe(F.col("of")), "left")
    reach = F.col("reach") * F.sqrt(1 + STEADY_WORDS / F.greatest("n_words", F.lit(1)))
    usual = F.col("bits_per_byte").between(F.col("low") - reach, F.col("high") + reach)
    return judged.select("doc_id", *names, "base_failed", "bits_per_byte", (~F.col("base_failed") & usual).alias("kept"))
