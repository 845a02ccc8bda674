"""Document fingerprints in the manner of I-Match, over several random lexicons.

Terms that nearly every document has say little, and terms that few have are
mostly noise.  Only terms within a band of document frequency count, so that
a changed rare word or stop word leaves the fingerprint alone.  One hash over
all such terms would still change with any of them, so several lexicons each
keep a random share of the band, and each gives a hash of its own.  Shares
go from large to small, since only small lexicons have few enough terms in
a long document to escape its changes.

Document frequency is counted over distinct texts, so copies do not make the
words of their text frequent.  Near copies are distinct, and a large group of
them does lift its words above the band.  A text whose frequent terms mostly
lie above the band therefore uses those as well.

A document's distinct terms in a lexicon are combined by exclusive or of
their hashes, which no order of the terms can change, just like hashing them
sorted.  Terms frequent enough for the band are few however many documents
there are, so the lexicons are small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgelens.llm.common import read_table, stored

BAND = (0.0005, 0.1)  # of all distinct texts
LEAST_IN_BAND = 1 / 3  # of a text's frequent terms; ordinary texts have twice that share, and keep it when edited
SHARES = (1 / 2, 1 / 6, 1 / 20, 1 / 60, 1 / 200, 1 / 600)  # of the band's terms
LEXICONS_PER_SHARE = 8
_LANES = 4  # 16-bit hashes in one long
_WORDS = len(SHARES) * LEXICONS_PER_SHARE // _LANES


def terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")
    return F.transform(F.array_distinct(words), lambda w: F.xxhash64(w))


def lexicons(docs: DataFrame, text: str = "text", band: tuple[float, float] = BAND) -> DataFrame:
    """``(term, common, m0, m1, ...)``: frequent terms, with their hash in every lexicon that keeps them.

    ``common`` terms lie above the band, the others in it.

    Each ``m`` packs four lexicons of 16 bits.  A document has a bounded
    number of distinct words on average, so at most that number divided by
    the band's lower end are kept.  Below 1 / lower end documents, every
    term counts.
    """
    texts = docs.select(F.count_distinct(F.xxhash64(F.col(text)))).first()[0]
    counts = (docs.select(F.col(text)).distinct().select(F.explode(terms(F.col(text))).alias("term"))
              .groupBy("term").count())
    kept = counts.filter(F.col("count") >= band[0] * texts)
    columns = []
    for word in range(_WORDS):
        lanes = F.lit(0).cast("long")
        for lane in range(_LANES):
            number = word * _LANES + lane
            draw = F.xxhash64("term", F.lit(number))
            share = int(SHARES[number // LEXICONS_PER_SHARE] * (1 << 32))
            hashed = F.when(draw.bitwiseAND(F.lit((1 << 32) - 1)) < share, F.shiftrightunsigned(draw, 48)).otherwise(0)
            lanes = lanes.bitwiseOR(F.shiftleft(hashed.cast("long"), 16 * lane))
        columns.append(lanes.alias(f"m{word}"))
    return kept.select("term", (F.col("count") > max(band[1] * texts, 1)).alias("common"), *columns)


def likeness(a: Column, b: Column) -> Column:
    """Between 0 and 1: the best share of equal hashes, over lexicons of one size, not empty in both.

    Fingerprints are hexadecimal text.  Equal ones have likeness 1.
    """
    def hashes(f: Column, level: int) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(LEXICONS_PER_SHARE - 1)), lambda i: F.substr(
            f, (i + level * LEXICONS_PER_SHARE) * 4 + 1, F.lit(4)))

    shares = []
    for level in range(len(SHARES)):
        pairs = F.filter(F.arrays_zip(hashes(a, level).alias("a"), hashes(b, level).alias("b")),
                         lambda p: (p["a"] != "0000") | (p["b"] != "0000"))
        equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
        # Few lexicons that hold anything say little, so at least half of them make up the share.
        shares.append(equal / F.greatest(F.size(pairs), F.lit(LEXICONS_PER_SHARE // 2)))
    return F.when(a == b, 1.0).otherwise(F.greatest(*shares))


def fingerprint(rows: DataFrame, keys: list[str], texts: dict[str, str], lexicon: DataFrame) -> DataFrame:
    """``keys`` and, for each ``name: text column``, the fingerprint ``name``.

    ``keys`` must tell all rows apart.  A text without any frequent term in a
    lexicon is identified by a hash of the whole text instead.
    """
    tagged = F.explode(F.array(*[
        F.struct(F.lit(i).alias("which"), F.xxhash64(F.coalesce(F.col(column), F.lit(""))).alias("whole"),
                 F.concat(F.array(F.lit(0).cast("long")), terms(F.col(column))).alias("terms"))
        for i, column in enumerate(texts.values())]))
    # Term 0 stands in every text and in no lexicon, so that texts without terms stay.
    nothing = lexicon.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("term"), F.lit(None).cast("boolean").alias("common"), *[F.lit(0).cast("long").alias(f"m{i}") for i in range(_WORDS)])
    each = (rows.select(*keys, tagged.alias("t")).select(*keys, "t.which", "t.whole", F.explode("t.terms").alias("term"))
            .join(F.broadcast(lexicon.unionByName(nothing)), "term"))
    both = each.groupBy(*keys, "which", "whole").agg(
        F.avg(F.when(F.col("common"), 0).when(~F.col("common"), 1)).alias("in_band"),
        *[F.bit_xor(f"m{i}").alias(f"all{i}") for i in range(_WORDS)],
        *[F.bit_xor(F.when(F.col("common"), 0).otherwise(F.col(f"m{i}"))).alias(f"m{i}") for i in range(_WORDS)])
    summed = both.select(*keys, "which", "whole", *[
        F.when(F.col("in_band") < LEAST_IN_BAND, F.col(f"all{i}")).otherwise(F.col(f"m{i}")).alias(f"m{i}")
        for i in range(_WORDS)])
    lanes = [F.lpad(F.hex(F.shiftrightunsigned(F.col(f"m{i}"), 16 * lane).bitwiseAND(F.lit(0xFFFF))), 4, "0")
             for i in range(_WORDS) for lane in range(_LANES)]
    empty = " and ".join(f"m{i} = 0" for i in range(_WORDS))
    text = F.lower(F.when(F.expr(empty), F.rpad(F.lpad(F.hex("whole"), 16, "0"), 4 * len(lanes), "0"))
                   .otherwise(F.concat(*lanes)))
    return summed.groupBy(*keys).agg(*[F.max(F.when(F.col("which") == i, text)).alias(name)
                                       for i, name in enumerate(texts)])


def with_next(docs: DataFrame, order: str, text: str, blocks: int) -> DataFrame:
    """``docs`` dealt into ranges of ``order``, each row with the text that follows it.

    Adds ``block``, ``place`` (the row's place in its block), ``borrowed``
    and ``next_text``.  A block ends with borrowed copies of the first rows of
    the next block, and the last block with those of the first, so every
    other row finds its successor within its block.  Rows of equal order
    follow each other by text; NULLs come first.
    """
    ordered = docs.withColumn("_order", F.coalesce(F.col(order).cast("long"), F.lit(-(1 << 63))))
    steps = [i / blocks for i in range(1, blocks)]
    bounds = ordered.select(F.percentile_approx("_order", steps or [0.5], 10_000)).first()[0] or []
    bounds = sorted(set(bounds)) if steps else []
    block = F.size(F.filter(F.lit(bounds).cast("array<long>"), lambda b: b < F.col("_order"))) if bounds else F.lit(0)
    ordered = ordered.withColumn("block", block)
    firsts = sorted(ordered.groupBy("block").agg(F.min("_order")).collect())  # one row per block
    lenders = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    lent = F.lit(None).cast("int")
    for first, to in lenders.items():
        lent = F.when(F.col("_order") == first, F.lit(to)).otherwise(lent)
    copies = F.filter(F.array(F.struct(F.col("block").alias("block"), F.lit(False).alias("borrowed")),
                              F.struct(lent.alias("block"), F.lit(True).alias("borrowed"))),
                      lambda c: c["block"].isNotNull())
    dealt = ordered.withColumn("_copy", F.explode(copies)).drop("block").select("*", "_copy.*").drop("_copy")
    line = Window.partitionBy("block").orderBy("borrowed", "_order", text)
    return (dealt.withColumn("next_text", F.lead(text).over(line)).withColumn("place", F.row_number().over(line))
            .drop("_order"))


def run_edit_robustness(spark: SparkSession, root: str) -> DataFrame:
    """How fingerprints hold up when the last quarter of each document is replaced from the next one.

    Compares each document's fingerprint with that of its edited text and
    with that of the next document.
    """
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = stored(lexicons(docs))
    blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = F.length("text")
    moved = F.floor(size / 4).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), size - moved), F.substr("next_text", F.lit(1), moved))
    rows = (with_next(docs, "doc_id", "text", blocks)
            .withColumn("edited", F.when(F.col("next_text").isNull(), F.col("text")).otherwise(edited))
            .select("block", "place", "borrowed", "doc_id", size.cast("long").alias("n_chars"), "text", "edited",
                    F.sha2("edited", 256).alias("edited_sha256")))
    keys = ["block", "place", "borrowed", "doc_id", "n_chars", "edited_sha256"]
    prints = fingerprint(rows, keys, {"fingerprint": "text", "edited_fingerprint": "edited"}, lexicon)
    line = Window.partitionBy("block").orderBy("place")
    return (prints.withColumn("_next", F.lead("fingerprint").over(line)).filter(~F.col("borrowed"))
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.coalesce("_next", "fingerprint")).alias("near_next")))
