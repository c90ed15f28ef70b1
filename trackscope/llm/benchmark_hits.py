"""Finding and removing benchmark passages in training texts, with Spark SQL functions only.

The benchmark's word n-grams form a broadcast hash set; the windows of every
document are looked up in it.  The lookup compares whole n-grams, so a hit is
a true occurrence and not only an equal hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NGRAM_WORDS = 10

#: Windows are made for so many words of a text at a time.
SPAN_WORDS = 4096

#: N-grams up to this many bytes are broadcast; more are joined by shuffling.
MAX_BROADCAST_BYTES = 64 << 20

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bytes of ASCII that separate words: all but letters and digits.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words(text: Column) -> Column:
    """The lower-cased words of a text: runs of ASCII letters, digits and all characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.filter(F.split(lowered, _SEPARATORS + "+"), lambda x: x != "")


def windows(items: Column, lengths: list[int]) -> Column:
    """All runs of so many words, for each length, as structs of start, length and text."""

    def of(w: Column, length: int) -> Column:
        last = F.size(w) - length
        starts = F.when(last >= 0, F.sequence(F.lit(0), F.greatest(last, F.lit(0)))).otherwise(F.array().cast("array<int>"))
        return F.transform(
            starts,
            lambda i: F.struct(
                i.alias("start"),
                F.lit(length).alias("length"),
                F.array_join(F.slice(w, i + 1, length), " ").alias("ngram"),
            ),
        )

    # The outer step makes the words once for all windows.
    return F.flatten(F.flatten(F.transform(F.array(items), lambda w: F.array(*[of(w, n) for n in lengths]))))


def spans(items: Column, overlap: int) -> Column:
    """Words in spans of ``SPAN_WORDS`` as structs of ``first`` (its place) and ``words``, with some of the next span."""

    def cut(w: Column) -> Column:
        none = F.array().cast("array<int>")
        firsts = F.when(F.size(w) > 0, F.sequence(F.lit(0), F.size(w) - 1, F.lit(SPAN_WORDS))).otherwise(none)
        return F.transform(firsts, lambda i: F.struct(i.alias("first"), F.slice(w, i + 1, SPAN_WORDS + overlap).alias("words")))

    return F.flatten(F.transform(F.array(items), cut))


def benchmark_ngrams(items: DataFrame, item_col: str, text_col: str, length: int) -> DataFrame:
    """Each n-gram of the benchmark with its number of words and the items that hold it.

    An item shorter than ``length`` words gives one n-gram of all its words.
    """
    listed = items.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("w"))
    short = listed.where(F.size("w").between(1, length - 1)).select(
        "item", F.size("w").alias("length"), F.array_join("w", " ").alias("ngram")
    )
    full = listed.select("item", F.explode(windows(F.col("w"), [length])).alias("x")).select(
        "item", "x.length", "x.ngram"
    )
    return short.union(full).groupBy("length", "ngram").agg(F.collect_set("item").alias("items"))


def find_hits(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    length: int = NGRAM_WORDS,
) -> DataFrame:
    """One row (id, positions, items) for each document in which a benchmark n-gram occurs.

    ``positions`` are the sorted numbers of the words inside occurrences,
    ``items`` the ids, as sorted strings, of the items they come from (items
    without an id are not named).  Null and empty texts have no words and no
    hits.  Rows that repeat an id are reported together.
    """
    ngrams = benchmark_ngrams(items, item_col, item_text_col, length)
    found = ngrams.groupBy("length").agg(F.sum(F.octet_length("ngram") + 64 + 16 * F.size("items"))).collect()
    lengths = [n for n, _ in found] or [length]  # at most ``length`` values
    known = F.broadcast(ngrams) if sum(size for _, size in found) <= MAX_BROADCAST_BYTES else ngrams
    # A text of any length becomes rows of bounded size before its windows are made.
    parts = docs.select(F.col(id_col).alias("id"), F.explode(spans(words(F.col(text_col)), max(lengths) - 1)).alias("part"))
    at = parts.select("id", "part.first", F.explode(windows(F.col("part.words"), lengths)).alias("x"))
    hits = at.select("id", (F.col("first") + F.col("x.start")).alias("start"), "x.length", "x.ngram").join(known, ["ngram", "length"])
    return (
        hits.groupBy("id")
        .agg(F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("items").alias("items"))
        .select(
            "id",
            F.array_sort(
                F.array_distinct(
                    F.flatten(
                        F.transform("spans", lambda x: F.sequence(x["start"], x["start"] + x["length"] - F.lit(1)))
                    )
                )
            ).alias("positions"),
            F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"),
        )
    )


def remove_hits(
    docs: DataFrame, hits: DataFrame, id_col: str = "doc_id", text_col: str = "text", remove: str = "documents"
) -> DataFrame:
    """``docs`` without its benchmark passages.

    ``remove="documents"`` drops every document with a hit, ``"spans"`` only
    the words inside occurrences, with what separates them from the word
    before.  Documents without a hit stay as they are.
    """
    if remove == "documents":
        return docs.join(hits.select(F.col("id").alias("__id")), F.col(id_col).eqNullSafe(F.col("__id")), "left_anti")
    marked = docs.join(
        hits.select(F.col("id").alias("__id"), F.col("positions").alias("__at")),
        F.col(id_col).eqNullSafe(F.col("__id")),
        "left",
    )
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
    pieces = F.regexp_extract_all(F.col(text_col), F.lit(f"({_SEPARATORS}*{word}+)"), F.lit(1))
    kept = F.filter(pieces, lambda x, i: ~F.array_contains(F.col("__at"), i))
    text = F.concat(F.array_join(kept, ""), F.regexp_extract(text_col, f"({_SEPARATORS}*)$", 1))
    return marked.withColumn(text_col, F.when(F.col("__at").isNull(), F.col(text_col)).otherwise(text)).drop(
        "__id", "__at"
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of ``folder``: its words, those inside benchmark passages, and the items these come from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    hits = find_hits(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    counts = docs.select("doc_id", F.size(words(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce(F.size("positions"), F.lit(0))
    return counts.join(hits, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id",
        "n_words",
        F.greatest(n_hit, F.lit(0)).cast("long").alias("n_hit"),
        F.greatest(F.coalesce(F.size("items"), F.lit(0)), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.concat_ws(",", "items"), F.lit("")), 256).alias("items_sha256"),
        F.col("id").isNotNull().alias("contaminated"),
    )
