"""Document fingerprints by order MinHash, in built-in functions only.

A fingerprint estimates how alike two texts are word by word *and* in the order of
their parts, so moved passages count as changes, as they do in edit distance.  The
k-mers (runs of ``K`` words) of a text are numbered by occurrence, hashed, and the
smallest hash of each of ``2 * TUPLES`` bins is kept.  The two minima of a tuple are
put into the order in which they stand in the text and hashed together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 3  # words of a k-mer
# A word ends at white space.  In scripts without spaces, and in runs of 32 characters or more, each character is a word.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"(?U)(?:\G(?<=\S)|(?=\S{{32}}))\S|[{_UNSPACED}]|[^\s{_UNSPACED}]+"
TUPLES = 32  # hashes in a fingerprint
RANGE_BYTES = 32 << 20  # text of the documents that a task sees in order
# A k-mer is one number: its bin (2 * TUPLES of them), its hash, its place in the text.
_PLACE, _HASH = 31, 26  # bits; a string is shorter than 2^31
_BIN = _PLACE + _HASH


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, an array of up to ``TUPLES`` hashes, for the text column ``text``.

    Equal texts have equal fingerprints.  A null text counts as empty; a text of
    fewer than ``K`` words is one k-mer.  Words are what white space separates, or single
    characters where a text has none.
    """
    words, kmers, turns, minima = (f"_{name}_{x}" for x in ("words", "kmers", "turns", "minima"))
    place = (1 << _PLACE) - 1
    at = lambda column, i: F.get(F.col(column), i)
    same = lambda x, y, bits: F.shiftright(x, bits) == F.shiftright(y, bits)

    df = df.withColumn(words, F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(_WORD), F.lit(0)))
    df = df.withColumn(kmers, F.array_sort(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - K, F.lit(0))),
        lambda i: F.shiftrightunsigned(F.xxhash64(*[at(words, i + k) for k in range(K)]), 1)
        .bitwiseAND(F.lit(~place)).bitwiseOR(i.cast("long"))))).drop(words)

    # Repeated k-mers stand side by side in text order.  Where such runs begin and end:
    df = df.withColumn(turns, F.filter(F.sequence(F.lit(0), F.size(kmers) - 1), lambda i: (
        F.coalesce(same(at(kmers, i - 1), at(kmers, i), _PLACE), F.lit(False))
        != F.coalesce(same(at(kmers, i), at(kmers, i + 1), _PLACE), F.lit(False)))))
    # A first occurrence keeps its hash; occurrence n > 0 gets one of its own in the same bin.
    numbered = lambda x, n: (
        F.shiftleft(F.shiftright(x, _BIN), _BIN)
        .bitwiseOR(F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.shiftright(x, _PLACE), n), 64 - _HASH), _PLACE))
        .bitwiseOR(x.bitwiseAND(F.lit(place))))
    repeats = F.when(F.size(turns) > 0, F.flatten(F.transform(
        F.sequence(F.lit(0), F.size(turns) - 2, F.lit(2)),
        lambda t: F.transform(F.sequence(at(turns, t) + 1, at(turns, t + 1)), lambda i: numbered(at(kmers, i), i - at(turns, t))))))
    new_bin = lambda column: lambda x, i: (i == 0) | ~same(x, at(column, i - 1), _BIN)
    firsts = F.filter(kmers, new_bin(kmers))
    df = df.withColumn(minima, F.array_sort(F.concat(firsts, F.coalesce(repeats, F.array().cast("array<long>"))))).drop(kmers, turns)
    df = df.withColumn(minima, F.filter(minima, new_bin(minima)))

    # A tuple is a pair of neighbouring bins; either may be empty in a short text.
    value = lambda x: F.shiftright(x, _PLACE)
    in_text_order = lambda x, y: F.when(
        x.bitwiseAND(F.lit(place)) < y.bitwiseAND(F.lit(place)), F.xxhash64(value(x), value(y))
    ).otherwise(F.xxhash64(value(y), value(x)))
    heads = F.filter(F.sequence(F.lit(0), F.size(minima) - 1),
                     lambda i: (i == 0) | ~same(at(minima, i), at(minima, i - 1), _BIN + 1))
    return df.withColumn(name, F.transform(heads, lambda i: F.when(
        same(at(minima, i), at(minima, i + 1), _BIN + 1), in_text_order(at(minima, i), at(minima, i + 1))
    ).otherwise(F.xxhash64(value(at(minima, i)))))).drop(minima)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes in two fingerprints, 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(a), F.size(b))


def with_next(df: DataFrame, key: str, columns: list[str], ranges: int) -> DataFrame:
    """Add ``next_<column>`` of the row with the next smaller ``key``; the last row is followed by the first.

    Rows are cut into about ``ranges`` ranges of ``key``.  The row that follows a
    range and the first row after the last are copied into it, so each range is
    completed on its own and no task sees the whole table.  ``key`` is unique.
    """
    cuts = F.percentile_approx(key, F.array(*[F.lit(i / ranges) for i in range(1, ranges)])) if ranges > 1 else F.array(F.min(key))
    bounds = df.agg(F.array_distinct(cuts).alias("cuts"), F.max(key).alias("last")).first()
    cuts = F.lit(sorted(bounds["cuts"] or []))
    k = F.col(key)
    own = F.size(F.filter(cuts, lambda cut: cut < k))
    target = lambda part, copy, wrap: F.struct(part.alias("part"), F.lit(copy).alias("copy"), F.lit(wrap).alias("wrap"))
    targets = F.filter(
        F.array(target(own, False, False),
                F.when(F.array_contains(cuts, k), target(own + 1, True, False)),
                F.when(k == F.lit(bounds["last"]), target(F.lit(0), True, True))),
        lambda t: t.isNotNull())
    spread = df.withColumn("_to", F.explode(targets))
    order = Window.partitionBy("_to.part").orderBy("_to.wrap", k.desc())
    following = spread.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
    return following.where(~F.col("_to.copy")).drop("_to")


def fingerprint_report(documents: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited version of its text.

    The edit replaces the last third of the text by as many characters from the
    beginning of the next document (by descending ``doc_id``).  ``near_edited`` and
    ``near_next`` are the likeness to the edited text and to the next document.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    pairs = with_next(add_fingerprint(texts, "text", "fingerprint"), "doc_id", ["text", "fingerprint"], ranges)
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")), F.substring("next_text", F.lit(1), cut))
    pairs = pairs.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", edited)
    pairs = add_fingerprint(pairs.drop("text", "next_text"), "edited", "edited_fingerprint")
    as_text = lambda c: F.array_join(F.transform(c, lambda x: F.lower(F.hex(x))), ",")
    return pairs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text("fingerprint").alias("fingerprint"), as_text("edited_fingerprint").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
