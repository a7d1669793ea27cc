"""The operators applied to whole tables of a folder; each function takes (spark, tables_dir)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import byte_pair, decontaminate, line_dedup, near_dedup, page_text, passages, quality_model, quality_rules, resampling, secrets, simhash, toxicity, vector_codes
from ledgerflow.llm.storage import settle
from ledgerflow.workspace import read_table


def fold(of: int) -> Column:
    """A fixed fold of each document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items contained in documents."""
    return decontaminate.find_contained(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learn toxicity from the labels outside fold 1 of 3, with their share of toxic texts as the prior."""
    known = labels.where((fold(3) != 1) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = known.where("toxic = 1").orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.MAX_TEXTS).select("doc_id")
    seen = documents.where(fold(3) != 1)
    sample = seen.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(toxicity.MAX_TEXTS)
    # Both id lists hold MAX_TEXTS rows at most.
    return toxicity.train_toxicity(seen.join(F.broadcast(toxic), "doc_id"), seen.join(F.broadcast(sample), "doc_id"), prior)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those whose labels were not learnt."""
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity_model(documents, read_table(spark, tables_dir, "labels"))
    scores = toxicity.score_toxicity(documents, model)
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def ranks_file() -> str:
    """The rank file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of the ids and of the decoded bytes of every document."""
    found = byte_pair.encode_documents(read_table(spark, tables_dir, "documents"), ranks_file(), check=True)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; ``held_out`` marks those whose labels were not learnt."""
    described = settle(quality_model.describe_texts(read_table(spark, tables_dir, "documents")))
    trees = quality_model.train_quality(described, read_table(spark, tables_dir, "labels").where(fold(5) != 0))
    scores = quality_model.score_quality(described, trees)
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality rules applied to every document."""
    return quality_rules.apply_quality_rules(read_table(spark, tables_dir, "documents"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that score under 0.7 for toxicity."""
    return toxicity.drop_toxic(docs, toxicity_model(docs, read_table(spark, tables_dir, "labels")), 0.7)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return docs.join(near_dedup.near_duplicates(docs).where("not kept"), "doc_id", "left_anti")


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    return docs.join(decontaminate.find_contained(docs, read_table(spark, tables_dir, "benchmark")), "doc_id", "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of each document, as little-endian unsigned 32-bit integers."""
    return byte_pair.encode_documents(docs, ranks_file())


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that appear earlier."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents without the runs of lines that appear earlier."""
    return line_dedup.remove_repeated_lines(docs)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    one = F.struct("start", "kind", "end")
    by_document = secrets.find_secrets(documents).groupBy("doc_id").agg(F.array_sort(F.collect_list(one)).alias("spans"))
    found = documents.select("doc_id").join(by_document, "doc_id", "left")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:long,kind:int,end:long>>"))
    names = F.array(*[F.lit(k.name) for k in secrets.KINDS])
    joined = lambda x: F.array_join(F.transform(x, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    base = F.filter(spans, lambda s: s["kind"] < len(secrets.BASE))
    counts = [count(i).alias(f"n_{k.name}") for i, k in enumerate(secrets.BASE)]
    return found.select("doc_id", *counts, F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(spans).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = page_text.extract_page_texts(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    found = passages.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of similar ones."""
    found = simhash.simhash_groups(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored for its likeness to the benchmark texts, with the rank of those drawn."""
    return resampling.resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error, the error of its label, and a digest of the codebooks."""
    found = vector_codes.compress_vectors(read_table(spark, tables_dir, "embeddings"))
    numbers = ",".join(map(str, found.codebooks.ravel().tolist()))
    by_label = found.codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256")
    return found.codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", digest)
