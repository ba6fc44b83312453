"""Finding credentials in documents with patterns and randomness tests.

Three patterns find assigned passwords and tokens, access keys and hexadecimal
keys. Other long words are credentials if their characters look drawn at
random. Each gets the encoding its characters fit, and three tests against
uniform drawing from that alphabet: a chi-squared test of the character counts,
a runs test of the upper and lower half, and a lag-one serial correlation. Keys
pass with evenly spread p-values; words, names and paths pile up near zero.
That difference gives, for each encoding and length, the lowest p-value at
which the share of false finds stays below a limit.

Everything is a DataFrame expression. Texts are never shuffled; only the places
of matches are.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagelake.llm.tables import small, stored
from pagelake.sources.tables import table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Pattern and least length of each kind; for an assignment the length is that of its value.
KINDS = {"assign": (ASSIGN, 6), "access": (r"AKIA[A-Z0-9]{16,}", 20), "hex": (r"[0-9a-f]{24,}", 24)}
WORD = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
RANDOM = "random"
FALSE_SHARE = 0.05
P_BINS = 20
REDACTED = "[SECRET]"

_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings from the narrowest: characters and the least length at which the tests tell keys from words.
ENCODINGS = [
    (_DIGITS, 32),
    (_DIGITS + "abcdef", 20),
    (_DIGITS + "ABCDEF", 20),
    (_LOWER, 48),
    (_UPPER, 48),
    (_UPPER + "234567", 24),
    (_LOWER + _DIGITS, 24),
    (_UPPER + _LOWER + _DIGITS + "+/_-", 20),
]


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of a standard normal variable, to about four digits."""
    return 1 / (1 + F.exp(F.lit(1.5976) * z + F.lit(0.07056) * z * z * z))


def _two_sided(z: Column) -> Column:
    return 2 * _upper_tail(F.abs(z))


def _encoding(word: Column) -> Column:
    """Number of the narrowest encoding that has all characters of the word."""
    found = F.lit(len(ENCODINGS) - 1)
    for number, (characters, _) in reversed(list(enumerate(ENCODINGS[:-1]))):
        found = F.when(F.translate(word, characters, "") == "", number).otherwise(found)
    return found


def _pick(number: Column, values: list) -> Column:
    return F.element_at(F.array([F.lit(v) for v in values]), number + 1)


def randomness(words: DataFrame) -> DataFrame:
    """Add ``encoding``, ``size`` (log2 of the length, in halves) and ``p`` to rows with a ``word``.

    ``p`` is how well the word's characters agree with uniform drawing, between
    0 and 1; it is 0 for words too short for their encoding.
    """
    body = F.rtrim(F.col("word"), F.lit("="))
    named = words.withColumn("body", F.when(body == "", F.col("word")).otherwise(body)).withColumn("encoding", _encoding(F.col("body")))
    named = (
        named.withColumn("alphabet", _pick(F.col("encoding"), [c for c, _ in ENCODINGS]))
        .withColumn("least", _pick(F.col("encoding"), [n for _, n in ENCODINGS]))
        .withColumn("n", F.length("body").cast("double"))
        .withColumn("a", F.length("alphabet").cast("double"))
        .withColumn("ranks", F.transform(F.split("body", ""), lambda c: F.instr(F.col("alphabet"), c).cast("double")))
    )
    n, a, ranks = F.col("n"), F.col("a"), F.col("ranks")
    squares = F.aggregate(F.array_distinct(ranks), F.lit(0.0), lambda sum_, r: sum_ + F.pow(F.size(F.filter(ranks, lambda x: x == r)), F.lit(2.0)))
    chi = a / n * squares - n
    free = a - 1
    spread = F.lit(2.0) / (9 * free)
    uniform = _upper_tail((F.cbrt(F.greatest(chi, F.lit(0.0)) / free) - 1 + spread) / F.sqrt(spread))
    before, after = F.slice(ranks, F.lit(1), F.size(ranks) - 1), F.slice(ranks, F.lit(2), F.size(ranks) - 1)
    middle = (a + 1) / 2
    changes = F.aggregate(F.zip_with(before, after, lambda x, y: ((x > middle) != (y > middle)).cast("double")), F.lit(0.0), lambda s, x: s + x)
    runs = _two_sided((2 * changes - (n - 1)) / F.sqrt(n - 1))
    products = F.aggregate(F.zip_with(before, after, lambda x, y: (x - middle) * (y - middle)), F.lit(0.0), lambda s, x: s + x)
    serial = _two_sided(products / ((a * a - 1) / 12) / F.sqrt(n - 1))
    p = F.when(n >= F.col("least"), 1 - F.pow(1 - F.least(uniform, runs, serial, F.lit(1.0)), F.lit(3.0))).otherwise(0.0)
    size = F.floor(2 * F.log2(F.length("word"))).cast("int")
    return named.select(*words.columns, "encoding", size.alias("size"), p.alias("p"))


def limits(docs: DataFrame, false_share: float = FALSE_SHARE) -> dict[tuple[int, int], float]:
    """The lowest accepted p-value for each encoding and length, from all words of the corpus.

    Genuine keys are even over the p-values, so their number follows from the
    upper half; what a limit accepts beyond them is false.
    """
    words = docs.where(F.col("text").rlike(WORD)).select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    place = F.least(F.floor(F.col("p") * P_BINS).cast("int"), F.lit(P_BINS - 1))
    counts: dict[tuple[int, int], list[int]] = defaultdict(lambda: [0] * P_BINS)
    for row in randomness(words).groupBy("encoding", "size", place.alias("place")).count().collect():
        counts[row["encoding"], row["size"]][row["place"]] = row["count"]
    accepted = {}
    for key, found in counts.items():
        genuine = sum(found[P_BINS // 2 :]) * 2
        for place in range(1, P_BINS // 2 + 1):
            kept = sum(found[place:])
            if kept and kept - genuine * (1 - place / P_BINS) <= false_share * kept:
                accepted[key] = place / P_BINS
                break
    return accepted


def _matches(kind: str, pattern: str) -> Column:
    """Per match of a pattern its kind, its number, the length of the text before it back to the previous match, and itself."""
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)), F.length)
    rows = F.transform(F.arrays_zip(found.alias("word"), gaps.alias("gap")), lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("number"), m["gap"].alias("gap"), m["word"].alias("word")))
    return F.when(text.rlike(pattern), rows).otherwise(F.array().cast("array<struct<kind:string,number:int,gap:int,word:string>>"))


def _genuine(frame: DataFrame, accepted: dict[tuple[int, int], float]) -> DataFrame:
    """Keep the rows whose ``word`` is long enough for its ``kind``, or random; rows without a match stay."""
    value = F.when(F.col("kind") == "assign", F.regexp_extract("word", ASSIGN, 2)).otherwise(F.col("word"))
    least = F.coalesce(*[F.when(F.col("kind") == k, n) for k, (_, n) in KINDS.items()], F.lit(0))
    limit = F.lit(2.0)
    for (encoding, size), p in accepted.items():
        limit = F.when((F.col("encoding") == encoding) & (F.col("size") == size), p).otherwise(limit)
    tested = randomness(frame)
    good = F.when(F.col("kind") == RANDOM, F.col("p") >= limit).otherwise(F.length(value) >= least)
    return tested.withColumn("good", F.coalesce(good, F.lit(False))).drop("encoding", "size", "p")


def _found(docs: DataFrame, false_share: float) -> DataFrame:
    """One row per match with its place, and whether it is a credential; one row for documents without a match."""
    accepted = limits(docs, false_share)
    patterns = {kind: pattern for kind, (pattern, _) in KINDS.items()} | {RANDOM: WORD}
    found = F.concat(*[_matches(kind, pattern) for kind, pattern in patterns.items()])
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_code"), F.explode_outer(found).alias("match")).distinct()
    return _genuine(rows.select("doc_id", "text_code", "match.*"), accepted)


def secret_spans(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end) of every row, in code points and text order.

    Null and empty texts have no spans. Rows equal in ``doc_id`` and text are
    one document. Spans of different kinds may overlap. Other columns are not
    used.
    """
    before = Window.partitionBy("doc_id", "text_code", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("word")).over(before)
    order = F.array_position(F.array([F.lit(kind) for kind in [*KINDS, RANDOM]]), F.col("kind"))
    span = F.struct((end - F.length("word")).alias("start"), order.alias("order"), end.alias("end"), F.col("kind"))
    placed = _found(docs, false_share).withColumn("span", F.when(F.col("kind").isNotNull(), span))
    spans = F.sort_array(F.collect_list(F.when(F.col("good"), F.col("span"))))
    return placed.groupBy("doc_id", "text_code").agg(spans.alias("spans")).drop("text_code")


def redact(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """``docs`` with every credential replaced by a mark; ``n_chars``, if there, follows the new text.

    Rows and columns stay as they are otherwise, clean documents entirely.
    """
    found = _found(docs, false_share).where("good").groupBy("doc_id", "text_code")
    found = stored(found.agg(F.collect_set("word").alias("words")), "secrets")
    words = found["words"]
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_code"])
    longest_first = F.reverse(F.array_sort(F.transform(words, lambda w: F.struct(F.length(w).alias("size"), w.alias("word")))))
    clean = F.aggregate(longest_first, docs["text"], lambda text, w: F.replace(text, w["word"], F.lit(REDACTED)))
    text = F.when(words.isNull(), docs["text"]).otherwise(clean).alias("text")
    joined = docs.join(small(found), same, "left")
    columns = [text if c == "text" else docs[c] for c in docs.columns]
    if "n_chars" in docs.columns:
        changed = F.when(words.isNull(), docs["n_chars"]).otherwise(F.length(clean))
        columns[docs.columns.index("n_chars")] = changed.cast(docs.schema["n_chars"].dataType).alias("n_chars")
    return joined.select(columns)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("spans", lambda s: s["kind"] == kind)


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in every document: how many of each pattern, and where all of them are."""
    found = secret_spans(table(spark, tables, "documents"))
    count = [F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    base = F.filter("spans", lambda s: s["kind"] != RANDOM)
    return found.select("doc_id", *count, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
