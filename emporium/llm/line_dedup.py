"""Removal of lines that many documents share, such as menus, banners and licence notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.columns import ASCII_SPACE, ascii_lower, checkpointed, join_documents, text_key

#: Slices of one line's documents that are worked on apart, so that no task has all of a common line; one bit each.
SLICES = 64
WORD_BITS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_hashes(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """One row per line with a key of ``min_chars`` or more: 128-bit key hash, document, position.

    The key is the line without ASCII white space at its ends, A-Z in lower case.
    """
    lines = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.posexplode(_lines(F.col("text"))))
    key = ascii_lower(F.btrim("col", F.lit(ASCII_SPACE)))
    return (
        lines.select("doc_id", "text_key", "pos", key.alias("key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "text_key", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )


def _slice() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int")


def common_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """Key hashes found in ``min_docs`` or more documents, once for each ``slice`` of documents that has them.

    Hashes are range-partitioned and sorted by document and position, and the first occurrence in
    each document is counted as the rows stream by.  The documents of a line are dealt over
    ``SLICES`` partitions keys, and only their counts meet.
    """
    ordered = Window.partitionBy("h1", "h2", "slice").orderBy("doc_id", "pos")
    first = (F.row_number().over(ordered) == 1) | ~F.col("doc_id").eqNullSafe(F.lag("doc_id").over(ordered))
    return (
        lines.select("h1", "h2", _slice().alias("slice"), "doc_id", "pos")
        .repartitionByRange("h1", "h2", "slice")
        .select("h1", "h2", "slice", first.cast("long").alias("first"))
        .groupBy("h1", "h2")
        .agg(F.sum("first").alias("n_docs"), F.bit_or(F.expr("shiftleft(1L, slice)")).alias("slices"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2", F.explode(F.filter(F.sequence(F.lit(0), F.lit(SLICES - 1)), lambda s: F.getbit("slices", s) == 1)).alias("slice"))
    )


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Per document that loses lines, a bitmap of the lines it keeps.

    Columns ``doc_id``, ``text_key`` and ``keep``, a map from word number to 64 bits: bit ``p % 64``
    of word ``p / 64`` is set if line ``p`` stays.  Words of lines that all stay are left out.
    """
    lines = checkpointed(line_hashes(docs, min_chars))  # read by three passes, and far smaller than the texts
    dropped = lines.withColumn("slice", _slice()).join(common_lines(lines, min_docs), ["h1", "h2", "slice"], "left_semi")
    bit = F.expr(f"shiftleft(1L, pos % {WORD_BITS})")
    return (
        dropped.groupBy("doc_id", "text_key", F.expr(f"pos div {WORD_BITS}").alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
        .groupBy("doc_id", "text_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))
    )


def drop_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Documents without the lines whose key occurs in ``min_docs`` or more documents.

    A common line goes from every document, the first included.  Returns ``row`` (all columns of
    the document as they were), ``text`` (the lines that stay, joined by line feeds), ``n_lines``
    and ``n_dropped``.

    NULL and empty texts are one empty line, which has no key of a character and stays; NULL text
    stays NULL.  Rows with the same ``doc_id``, NULL included, count as one document.  Repeated
    rows are all returned.  An empty table gives an empty table.
    """
    bitmaps = keep_bitmaps(docs, min_docs, min_chars)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", text_key(F.col("text")).alias("text_key"))
    joined = join_documents(rows, bitmaps, "left").select("row", "keep", _lines(F.col("row.text")).alias("lines"))
    words = F.transform(
        F.sequence(F.lit(0), F.expr(f"(size(lines) - 1) div {WORD_BITS}").cast("int")),
        lambda w: F.coalesce(F.col("keep")[w.cast("long")], F.lit(-1).cast("long")),
    )
    kept = F.expr(
        f"filter(lines, (line, i) -> getbit(words[cast(i div {WORD_BITS} as int)], cast(i % {WORD_BITS} as int)) = 1)"
    )
    return (
        joined.withColumn("words", F.when(F.col("keep").isNotNull(), words))
        .select("row", F.size("lines").cast("long").alias("n_lines"), F.when(F.col("keep").isNotNull(), kept).alias("kept"))
        .select(
            "row",
            F.when(F.col("kept").isNull(), F.col("row.text")).otherwise(F.array_join("kept", "\n")).alias("text"),
            "n_lines",
            F.when(F.col("kept").isNull(), 0).otherwise(F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )


def without_common_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``docs`` with all columns, the common lines gone from ``text``, and ``n_chars``, if there, counted anew."""
    cut = drop_common_lines(docs, min_docs, min_chars)
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = F.when(F.col("n_dropped") > 0, row.withField("n_chars", F.length("text").cast("long"))).otherwise(F.col("row"))
    return cut.select(row.alias("row")).select("row.*")
