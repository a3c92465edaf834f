"""Find documents that contain benchmark items, also with other numbers, names or units.

Both sides are turned into templates: numbers, units after them and capitalised words
become typed slots. Five-word windows are joined by hash, once with slots for capitalised
words, so that other names match, and once with these words in lower case, so that other
cases match. Only words that the benchmark never has in lower case count as names. A
document contains an item if it has at least three quarters of the item's windows in
places that fill the slots consistently: one value of the item always became the same
value there. Other places, such as a second copy with a slip, don't count against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import stored
from larkspur.sources import read_table

WORDS = 5
PERCENT = 75
BROADCAST_WINDOWS = 1_000_000
# Marks that open a slot; a template keeps the mark and drops the value.
NUMBER, UNIT, NAME = "\x01", "\x02", "\x03"
UNITS = ["%", "percent", "mm", "cm", "m", "km", "miles", "feet", "inches", "mg", "g", "kg", "tons", "pounds",
         "ml", "l", "liters", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "dollars",
         "euros", "cents", "degrees", "volts", "watts"]


def slotted_words(text: Column) -> Column:
    """The words of a text without marks and case; slot values follow their slot's mark."""
    t = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{NUMBER}{UNIT}{NAME}]", " ")
    t = F.regexp_replace(t, r"([0-9]++(?:[.,][0-9]++)*+)", f" {NUMBER}$1 ")
    t = F.regexp_replace(t, f"(?<={NUMBER}[0-9.,]{{1,20}} {{1,3}})((?i:{'|'.join(UNITS)}))(?![\\p{{L}}])", f"{UNIT}$1")
    t = F.regexp_replace(t, rf"(?<![\p{{L}}\p{{M}}0-9{UNIT}])(\p{{Lu}}\p{{Ll}}+)", f"{NAME}$1")
    words = F.split(F.lower(t), rf"[^\p{{L}}\p{{M}}0-9%{NUMBER}{UNIT}{NAME}]+")
    return F.filter(words, lambda w: w != "")


def is_slot(word: Column) -> Column:
    return word < "\x04"


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def window_hashes(text: Column, words: int = WORDS) -> Column:
    """Two hashes for every run of ``words`` words, with slots for names and with names in
    lower case; none for shorter texts."""
    def of(w: Column) -> Column:
        template = F.transform(w, lambda x: F.when(is_slot(x), F.substring(x, 1, 1)).otherwise(x))
        literal = F.transform(w, lambda x: F.when(F.startswith(x, F.lit(NAME)), F.ltrim(x, F.lit(NAME)))
                              .when(is_slot(x), F.substring(x, 1, 1)).otherwise(x))
        return _bound(F.struct(template.alias("t"), literal.alias("l")), lambda s: F.when(
            F.size(s["t"]) >= words, F.transform(
                F.sequence(F.lit(2), 2 * (F.size(s["t"]) - words) + 3), lambda i: F.xxhash64(F.slice(
                    F.when(i % 2 == 0, s["t"]).otherwise(s["l"]), F.shiftright(i, 1), words)))))
    return _bound(slotted_words(text), of)


def _slots(df: DataFrame, key: str, text: str, position: str, value: str) -> DataFrame:
    marked = F.filter(F.transform(slotted_words(F.col(text)), lambda w, i: F.struct(
        i.alias("at"), w.alias("value"))), lambda s: is_slot(s["value"]))
    return df.select(F.col(key), F.explode(marked).alias("s")).select(
        key, F.col("s.at").alias(position), F.col("s.value").alias(value))


def contained_items(df: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``key, item, windows, item_windows, changed_values`` for every item a document contains.

    ``changed_values`` counts the item's slot values that the document nowhere kept. Missing
    texts contain nothing. Items of fewer than five words are ordinary phrases and never
    match; repeated items and rows without a key are taken once and not at all. An
    item's windows are broadcast if there are at most a million, and shuffled otherwise; so
    are the keys of the documents found.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("item_text")) \
        .where("item IS NOT NULL").dropDuplicates(["item"])
    # A window is named by its first hash and found by either.
    known = stored(items.select("item", window_hashes(F.col("item_text")).alias("all"))
                   .select("item", "all", F.posexplode("all").alias("n", "hash"))
                   .select("item", F.shiftright("n", 1).alias("at"), "hash",
                           F.get("all", F.col("n") - F.col("n") % 2).alias("window")).distinct(),
                   "benchmark-windows")
    sizes = known.groupBy("item").agg(F.countDistinct("window").alias("item_windows"))
    small = known.count() <= BROADCAST_WINDOWS
    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text")).where("key IS NOT NULL")
    found = rows.select("key", F.posexplode(window_hashes(F.col("text"))).alias("n", "hash")).join(
        F.broadcast(known) if small else known, "hash").withColumn("place", F.shiftright("n", 1))
    # Per item, where in the document it would begin: each such alignment is judged by itself.
    hits = stored(found.groupBy("key", "item", (F.col("place") - F.col("at")).alias("begin")).agg(
        F.collect_set(F.struct("at", "window")).alias("matched")), "benchmark-hits")

    def with_enough(alignments: DataFrame, *more: Column) -> DataFrame:
        windows = F.size(F.array_distinct(F.flatten(F.collect_list("matched.window"))))
        return (alignments.groupBy("key", "item").agg(windows.alias("windows"), *more).join(sizes, "item")
                .where(F.col("windows") * 100 >= F.col("item_windows") * percent))

    enough = stored(with_enough(hits).select("key", "item"), "contained-items")
    # Slots are only read from documents that have the windows.
    keys = enough.select("key").distinct()
    holders = rows.join(F.broadcast(keys) if keys.count() <= BROADCAST_WINDOWS else keys, "key", "left_semi")
    began = hits.join(enough, ["key", "item"])
    ordinary = items.select(F.explode(slotted_words(F.col("item_text"))).alias("word")).select(
        F.concat(F.lit(NAME), "word").alias("was")).distinct()
    slots = _slots(items, "item", "item_text", "at", "was").join(ordinary, "was", "left_anti").groupBy("item").agg(
        F.collect_list(F.struct("at", "was")).alias("slots"))
    inside = F.filter("slots", lambda s: F.exists("matched", lambda m: s["at"].between(
        m["at"], m["at"] + WORDS - 1)))
    filled = (began.join(slots, "item").select("key", "item", "begin", F.explode(inside).alias("s"))
              .select("key", "item", "begin", "s.was", (F.col("begin") + F.col("s.at")).alias("place"))
              .join(_slots(holders, "key", "text", "place", "became"), ["key", "place"], "left")
              # A name in lower case has no slot; its window matched because it is the same.
              .withColumn("became", F.coalesce("became", "was"))
              .groupBy("key", "item", "begin", "was").agg(F.collect_set("became").alias("became"))
              .withColumn("same", F.array_contains("became", F.col("was")))
              .groupBy("key", "item", "begin").agg(
                  F.max(F.size("became")).alias("values"),
                  F.collect_list(F.when(F.col("same"), F.col("was"))).alias("unchanged"),
                  F.collect_list(F.when(~F.col("same"), F.col("was"))).alias("changed")))
    consistent = began.join(filled, ["key", "item", "begin"], "left").where("coalesce(values, 1) = 1")
    changed = F.size(F.array_except(F.flatten(F.collect_list("changed")), F.flatten(F.collect_list("unchanged"))))
    return with_enough(consistent, changed.alias("changed_values")).select(
        F.col("key").alias(key), F.col("item").alias(item), "windows", "item_windows", "changed_values")


def without_benchmark(df: DataFrame, benchmark: DataFrame, *, text: str = "text", **names) -> DataFrame:
    """The rows of ``df``, all columns, that contain no benchmark item, also if they lack a key."""
    named = df.withColumn("_text", F.md5(text))
    found = contained_items(named, benchmark, key="_text", text=text, **names).select("_text").distinct()
    return named.join(found, "_text", "left_anti").select(df.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain."""
    return contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
