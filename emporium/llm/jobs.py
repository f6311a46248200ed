"""Entry points over a folder of corpus tables; each takes (spark, source_dir)."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import chat, class_model, decontaminate, line_dedup, mixing, quality, simhash, substrings, topk, turn_repair, warc, whitening
from emporium.llm.columns import written
from emporium.session import checkpoint_dir


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def repeated_strings_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, what is left without the 50-byte strings that documents of smaller id hold too."""
    cut = substrings.remove_repeats(table(spark, source_dir, "documents"), window=50)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["size"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of documents within 4 bits of one another."""
    groups = simhash.near_duplicates(table(spark, source_dir, "documents"), words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, whole or edited, with the alignment score of each item."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontaminate.with_benchmark_matches(docs, table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.explode("matches").alias("found")).select("doc_id", "found.item_id", "found.score")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page, its record as read back from WARC archives in which equal payloads are stored once.

    The archives stay in the shared checkpoint folder.
    """
    archives = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_archives(table(spark, source_dir, "pages"), archives, min_bytes=0)
    header = lambda name: F.col("headers")[name]
    return warc.read_archives(spark, archives).where("problem IS NULL").select(
        warc.page_number(header("warc-record-id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        header("warc-type").alias("record_type"),
        warc.page_number(header("warc-refers-to")).alias("refers_to"),
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the probability that its text is of good quality, learned from the labels."""
    features = quality.with_statistics(table(spark, source_dir, "documents"))
    model = quality.fit_on_labels(features, table(spark, source_dir, "labels"))
    scored = features.select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), quality.score(model, F.col("features")).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD).cast("int"))


def best_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every hundredth vector by id, the ten others with the highest inner product."""
    vectors = topk.whole_vectors(table(spark, source_dir, "embeddings"))
    return topk.top_matches(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def common_lines_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its lines, those dropped as common to 10 documents or more, and a digest of the rest."""
    cleaned = line_dedup.drop_common_lines(table(spark, source_dir, "documents"), min_docs=10, min_chars=1)
    return cleaned.select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the words that a mix of the sources at weights 5, 2, 1 takes from it."""
    mixed = mixing.mix(table(spark, source_dir, "documents"), weights=(5, 2, 1), max_repeats=3)
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the trained text, read back from its rendered form."""
    rendered = chat.render(chat.fold_events(chat.turns_as_messages(turns)))
    rendered = rendered.select("conv_id", "formatted", chat.parse(F.col("formatted")).alias("turns"), "pieces")
    turn = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    trained = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: chat.unescape(p["text"])), "")
    return rendered.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"),
        trained.alias("trained"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def repaired_conversations(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """Per conversation of ``conversations``, the faults among its ``turns``, the cheapest edits and a digest of the outcome.

    A conversation without turns has none of these and the digest of an empty text.
    """
    mended = turn_repair.repair(turns)
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    mended = mended.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    every = conversations.select(F.col("conv_id").alias("__conv")).distinct()
    return every.join(mended, F.col("__conv").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("__conv").alias("conv_id"),
        *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per embedding and component, of the 8 of greatest variance, its coordinate in standard deviations from the mean.

    ``deviation`` is NULL where it is too great for a long.
    """
    vectors = whitening.whole_vectors(table(spark, source_dir, "embeddings"))
    model = whitening.fit(vectors, components=8)
    whitened = written(whitening.whiten(vectors, model))
    error = whitening.identity_error(whitened, len(model.components))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return whitened.select(
        "vec_id", F.expr("try_cast(deviation AS long)").alias("deviation"), F.posexplode("whitened").alias("position", "whitened")
    ).select(
        "vec_id",
        (F.col("position") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("position")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def text_probabilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, its log10 probability by single words and by a class-based model, learned from six documents in seven."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = class_model.score(table(spark, source_dir, "documents"), held_out)
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
