"""Find credentials in text with patterns and with character Markov models.

Patterns catch secrets of known form.  For the rest, two Markov models of
character pairs are trained from samples that label themselves: the values
the patterns found are random strings, and long words of letters are
ordinary identifiers.  A long token whose characters follow each other as in
the random strings rather than as in the identifiers (by the mean
log-likelihood ratio per pair) is reported as well.

Everything runs as SQL functions.  A pattern's offsets come from the pieces
between its matches: each match starts where the pieces and matches before
it end.  What a function on arrays needs for every element is stored in a
column first, so each text is searched once however many matches it has.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelens.llm.common import read_table

ASSIGN = (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16
# Tokens for the Markov models: long ones with a letter.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{16,}"
IDENTIFIER = r"[A-Za-z_]{14,}"
TRAINING_TEXTS = 20_000  # about so many texts train the Markov models
MIN_RATIO = 0.5  # mean natural-log likelihood ratio per character pair
SURE_PAIRS = 19  # a token with fewer pairs needs the sum that these would have, so short ones need a higher mean

# Models tell letters apart without their case, and digits; everything else is one symbol.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789"
_SIDE = len(SYMBOLS) + 1


def _code(character: Column) -> Column:
    return F.call_function("locate", F.lower(character), F.lit(SYMBOLS))


def _pair_codes(value: Column) -> Column:
    """The consecutive character pairs of a string, each as one number."""
    codes = F.transform(F.split(value, ""), _code)
    return F.when(F.length(value) > 1, F.zip_with(
        F.slice(codes, 1, F.length(value) - 1), F.slice(codes, 2, F.length(value) - 1), lambda a, b: a * _SIDE + b))


_BLOCK = 200
_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"
# Every access key, hex string and token for the models has so many of these characters in a row.
_LONG = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16}"


def running(values: str, step: Callable[[Column, Column], Column]) -> Column:
    """Running totals, from 0, of a column of integer arrays, by an associative ``step`` such as a sum.

    An array grows by being copied, so totals are taken in blocks, which then
    get the total of the blocks before them.
    """
    def totals(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0)), lambda done, v: F.concat(done, F.array(step(F.element_at(done, -1), v))))

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK))
    blocks = F.transform(starts, lambda at: F.slice(totals(F.slice(values, at, F.lit(_BLOCK))), 2, _BLOCK))
    before = F.slice(totals(F.transform(blocks, lambda b: F.element_at(b, -1))), F.lit(1), F.size(starts))
    added = F.flatten(F.zip_with(blocks, before, lambda b, total: F.transform(b, lambda v: step(total, v))))
    return F.when(F.size(values) > 0, added).otherwise(F.array().cast("array<int>"))


def with_matches(docs: DataFrame, text: str, into: str, kinds: list[tuple[str, str, int, Column]]) -> DataFrame:
    """``docs`` with ``into``: leftmost non-overlapping matches as structs ``start, rank, kind, end, value``, sorted.

    Offsets are code points.  Each of ``kinds`` is a name, a pattern, its
    rank among matches with the same start, and a cheaper condition that every
    text with such a match meets.  Of a pattern with a second group only matches
    with ``MIN_ASSIGNED`` characters there are kept.
    """
    found, steps, ends = {}, {}, {}
    for kind, pattern, _, sign in kinds:
        parts = [F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                 F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap)).alias("gap")]
        if pattern == ASSIGN:
            parts.append(F.regexp_extract_all(text, F.lit(pattern), F.lit(2)).alias("assigned"))
        # The piece after the last match has no match.
        matches = F.filter(F.arrays_zip(*parts), lambda m: m["value"].isNotNull())
        kept = lambda m: F.length(m["assigned"]) >= MIN_ASSIGNED if pattern == ASSIGN else F.lit(True)
        none = F.array().cast("array<struct<value:string,size:int,step:int,keep:boolean>>")
        found[f"_{kind}"] = F.when(sign, F.transform(matches, lambda m: F.struct(
            m["value"], F.length(m["value"]).alias("size"), (m["gap"] + F.length(m["value"])).alias("step"),
            kept(m).alias("keep")))).otherwise(none)
        steps[f"_{kind}_steps"] = F.col(f"_{kind}.step")
        ends[f"_{kind}_ends"] = running(f"_{kind}_steps", lambda a, b: a + b)
    spans = [F.transform(
        F.filter(F.arrays_zip(F.col(f"_{kind}").alias("m"), F.col(f"_{kind}_ends").alias("end")), lambda x: x["m"]["keep"]),
        lambda x: F.struct((x["end"] - x["m"]["size"]).alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                           x["end"].alias("end"), x["m"]["value"].alias("value"))) for kind, _, rank, _ in kinds]
    return (docs.withColumns(found).withColumns(steps).withColumns(ends)
            .withColumn(into, F.array_sort(F.concat(*spans)).cast(_SPANS)).drop(*found, *steps, *ends))


def with_pattern_spans(docs: DataFrame, text: str, into: str) -> DataFrame:
    """``docs`` with ``into``: spans of the three pattern kinds, by start and then in the order assign, access, hex."""
    # Maximal runs of a class are as long as asked exactly when so many of its characters are in a row.
    access, digits = (p.replace("+", f"{{{n},}}") for p, n in ((ACCESS, MIN_ACCESS - 4), (HEX, MIN_HEX)))
    value = rf"[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]{{{MIN_ASSIGNED}}}"
    long = F.col("_long")
    return with_matches(docs.withColumn("_long", F.col(text).rlike(_LONG)), text, into, [
        ("assign", ASSIGN, 0, F.col(text).rlike(value)), ("access", access, 1, long & F.contains(F.col(text), F.lit("AKIA"))),
        ("hex", digits, 2, long)]).drop("_long")


def train_ratios(texts: DataFrame, text: str = "text", sample: int = TRAINING_TEXTS) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of each pair of symbols.

    Both models count pairs in about ``sample`` texts, chosen by a hash of
    the text, and are smoothed by one half.  The result has one number for
    each pair of symbols whatever the corpus.
    """
    share = int(1_000_000 * min(1, sample / max(texts.count(), 1)))
    texts = texts.filter(F.pmod(F.xxhash64(text), F.lit(1_000_000)) < share)
    samples = F.concat(
        F.transform("_found", lambda s: F.struct(F.lit(True).alias("random"), F.regexp_extract(
            s["value"], r"([A-Za-z0-9+/_.=-]+)$", 1).alias("value"))),
        F.transform(F.regexp_extract_all(F.col(text), F.lit(IDENTIFIER), F.lit(0)),
                    lambda w: F.struct(F.lit(False).alias("random"), w.alias("value"))))
    values = (with_pattern_spans(texts, text, "_found").select(F.explode(samples).alias("sample")).select("sample.*")
              .groupBy("random", "value").agg(F.count(F.lit(1)).alias("n")))
    counts = (values.select("random", F.explode(_pair_codes(F.col("value"))).alias("pair"))
              .groupBy("random", "pair").count().collect())  # at most two rows for each pair of symbols
    logs = {}
    for kind in (True, False):
        table = [[0.5] * _SIDE for _ in range(_SIDE)]
        for random, pair, n in counts:
            if random == kind:
                table[pair // _SIDE][pair % _SIDE] += n
        logs[kind] = [math.log(n / sum(row)) for row in table for n in row]
    return [round(a - b, 4) for a, b in zip(logs[True], logs[False])]


def find_secrets(docs: DataFrame, text: str = "text", ratios: list[float] | None = None,
                 min_ratio: float = MIN_RATIO, into: str = "secrets") -> DataFrame:
    """``docs`` with a column ``into``: spans found by patterns and by the Markov models.

    Each span has ``kind`` (assign, access, hex or markov), ``start`` and
    ``end`` (code points, end exclusive) and ``value``, sorted by start and
    then kind as listed.  Markov spans never overlap pattern spans.  A NULL
    or empty text has none.  Without ``ratios`` the models are trained on the
    same texts.  A column of ``docs`` named as ``into`` is replaced.
    """
    ratios = ratios if ratios is not None else train_ratios(docs, text)
    table = F.split(F.lit(",".join(map(str, ratios))), ",").cast("array<double>")

    def random_looking(span: Column) -> Column:
        pairs = _pair_codes(span["value"])
        total = F.aggregate(pairs, F.lit(0.0), lambda acc, p: acc + F.get(table, p))
        return total >= min_ratio * F.greatest(F.size(pairs), F.lit(SURE_PAIRS))

    found = with_pattern_spans(docs.withColumn("_whole", F.coalesce(F.col(text), F.lit(""))), "_whole", "_base")
    found = with_matches(found, "_whole", "_tokens", [("markov", CANDIDATE, 3, F.col("_whole").rlike(_LONG))])
    # Tokens never overlap each other, so one that overlaps a pattern span has such a span right after it, or
    # starts before the end of one that came earlier.
    found = (found.withColumn("_all", F.array_sort(F.concat("_base", F.filter("_tokens", random_looking))))
             .withColumn("_base_ends", F.transform("_all", lambda s: F.when(s["rank"] < 3, s["end"]).otherwise(0)))
             .withColumn("_reach", running("_base_ends", F.greatest)))
    beside = F.arrays_zip(F.col("_all").alias("span"), F.col("_reach").alias("reach"),
                          F.slice("_all", F.lit(2), F.size("_all")).alias("next"))
    kept = F.filter(beside, lambda x: (x["span"]["rank"] < 3) | (
        (x["reach"] <= x["span"]["start"]) & (x["next"].isNull() | (x["next"]["start"] >= x["span"]["end"]))))
    return (found.withColumn(into, F.transform(kept, lambda x: x["span"]))
            .drop("_whole", "_base", "_tokens", "_all", "_base_ends", "_reach"))


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "<secret>", **options) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; overlapping spans become one mask.

    All other columns stay as they are; a NULL text stays NULL.
    """
    found = find_secrets(docs, text, into="_secrets", **options)
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))
    parts = F.aggregate("_secrets", start, lambda acc, s: F.struct(
        F.when(s["start"] >= acc["at"], F.concat(
            acc["done"], F.substr(F.col(text), acc["at"] + 1, s["start"] - acc["at"]), F.lit(mask)))
        .otherwise(acc["done"]).alias("done"), F.greatest(acc["at"], s["end"]).alias("at")))
    masked = F.concat(parts["done"], F.substr(F.col(text), parts["at"] + 1))
    return found.withColumn(text, F.when(F.size("_secrets") > 0, masked).otherwise(F.col(text))).drop("_secrets")


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts by pattern, a digest of the pattern spans, and all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "markov")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(_digest(base), 256).alias("base_sha256"),
                        _digest(F.col("secrets")).alias("spans"))
