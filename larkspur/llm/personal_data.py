"""Find personal data: exact patterns, and further spans that weak labelers agree on.

E-mail and IP addresses, payment cards and international phone numbers have exact
patterns. Other digit groups and random-looking strings are only candidates. Several
labelers vote on each (or abstain): patterns, a gazetteer of credential prefixes, and
the words before the span. Nobody labels spans by hand; expectation-maximisation
estimates from the votes alone how reliable each labeler is, and so how likely each
candidate is personal. With these likelihoods a naive Bayes classifier is trained on
the candidates' features; it decides, also where every labeler abstained.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.storage import stored
from larkspur.sources import read_table

# Possessive quantifiers keep long runs linear, and never change what matches here.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
CANDIDATES = {
    "number": r"(?<![\p{L}0-9+.(])[(]?[0-9][0-9().\x20-]{7,40}[0-9](?![\p{L}0-9])",
    "secret": r"(?<![A-Za-z0-9])(?=[A-Za-z_/+=-]{0,80}[0-9])[A-Za-z0-9_/+=-]{16,}+",
}
# Words that announce personal data, and words that announce plain quantities.
ANNOUNCE = ["phone", "tel", "telephone", "mobile", "call", "fax", "account", "iban", "ssn", "passport", "id",
            "token", "key", "secret", "password", "credential"]
QUANTITY = ["page", "isbn", "version", "chapter", "price", "total", "figure", "table", "between"]
# Beginnings of access keys that well-known services issue.
PREFIXES = ["AKIA", "ASIA", "ghp_", "gho_", "sk_", "sk-", "pk_", "xoxb-", "xoxp-", "eyJ", "AIza", "glpat-"]
SPAN = "array<struct<start:int,end:int,value:string>>"
CONTEXT = 24
THRESHOLD = 0.5


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches with their places in code points, end exclusive."""
    def place(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), 1, F.size(found))
        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))

        def add(state: Column, step: Column) -> Column:
            begin = state["at"] + F.char_length(step["gap"])
            end = begin + F.char_length(step["value"])
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
                begin.alias("start"), end.alias("end"), step["value"].alias("value")))).alias("spans"))

        steps = F.zip_with(gaps, found, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
        return F.when(F.size(found) > 0, F.aggregate(steps, start, add)["spans"])

    return F.coalesce(_bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place), F.array().cast(SPAN))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3)
                        & (F.coalesce(F.try_to_number(F.right(p, F.lit(3)), F.lit("999")), F.lit(0)) <= 255))
    if kind == "card":
        return F.when(F.length(_digits(value)).between(16, 19), _passes_luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def exact_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind that has an exact pattern; failing matches are dropped."""
    found = {}
    for kind, pattern in PATTERNS.items():
        spans = F.filter(matches(text, pattern), lambda s: _valid(kind, s["value"]))
        found[kind] = F.when(F.contains(text, F.lit(NEEDS[kind])), spans).otherwise(F.array().cast(SPAN)) \
            if kind in NEEDS else spans
    return found


def _candidates(df: DataFrame) -> DataFrame:
    """Spans of ``row, text, exact`` that an exact pattern does not cover, with votes and features."""
    each = [F.transform(matches(F.col("text"), pattern), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.lower(F.substring(F.col("text"), F.greatest(F.lit(1), s["start"] + 1 - CONTEXT),
                            F.least(s["start"], F.lit(CONTEXT)))).alias("before")))
            for kind, pattern in CANDIDATES.items()]
    free = df.select("row", "exact", F.explode(F.concat(*each)).alias("s")).where(
        ~F.exists("exact", lambda e: (e["start"] < F.col("s.end")) & (F.col("s.start") < e["end"])))
    digits = F.length(_digits(F.col("value")))
    number = F.col("kind") == "number"
    announced = F.col("before").rlike(rf"(?<!\p{{L}})({'|'.join(ANNOUNCE)})[^\p{{L}}]{{0,6}}$")
    counted = F.col("before").rlike(rf"(?<!\p{{L}})({'|'.join(QUANTITY)})[^\p{{L}}]{{0,6}}$")
    mixed = F.col("value").rlike("[0-9][A-Za-z]+[0-9]+[A-Za-z]")
    known = F.col("value").rlike("^(" + "|".join(PREFIXES) + ")")
    grouped = F.col("value").rlike(r"^[(]?[0-9]{2,4}[)]?[ .-][0-9]{2,4}[ .-][0-9]{2,4}([ .-][0-9]{2,4})?$")
    votes = {"grouping": F.when(number, grouped), "digit_count": F.when(number, digits.between(9, 12)),
             "mixture": F.when(~number, mixed), "prefix": F.when(known, F.lit(True)),
             "context": F.when(announced, True).when(counted, False)}
    features = {"kind": F.col("kind"), "digits": F.least(digits, F.lit(20)).cast("string"),
                "length": F.least(F.length("value"), F.lit(40)).cast("string"),
                "announced": announced.cast("string"), "mixed": mixed.cast("string"),
                "grouped": grouped.cast("string")}
    return free.select("row", "s.*").select(
        "row", "kind", "start", "end",
        F.concat(*[F.coalesce(v.cast("int").cast("string"), F.lit("-")) for v in votes.values()]).alias("votes"),
        F.array(*[F.concat(F.lit(name + "="), f) for name, f in features.items()]).alias("features"))


def estimate_reliability(patterns: dict[str, int], rounds: int = 50) -> dict[str, float]:
    """How likely a span with each pattern of votes is personal.

    ``patterns`` counts the spans for each string of votes (1, 0, or - to abstain); there
    are at most three to the power of the labelers. A labeler starts out as right in
    four of five votes; counts of one of each kind smooth its estimates.
    """
    labelers = len(next(iter(patterns), ""))
    prior, says_yes = 0.5, [(0.2, 0.8)] * labelers
    likely: dict[str, float] = {}
    for _ in range(rounds):
        for votes in patterns:
            odds = math.log(prior / (1 - prior))
            for vote, (false, true) in zip(votes, says_yes):
                if vote != "-":
                    odds += math.log(true / false) if vote == "1" else math.log((1 - true) / (1 - false))
            likely[votes] = 1 / (1 + math.exp(-odds))
        total = sum(patterns.values())
        prior = (1 + sum(n * likely[v] for v, n in patterns.items())) / (2 + total)
        for k in range(labelers):
            rate = []
            for personal in (False, True):
                weight = {v: n * (likely[v] if personal else 1 - likely[v])
                          for v, n in patterns.items() if v[k] != "-"}
                start = 0.8 if personal else 0.2
                rate.append((10 * start + sum(w for v, w in weight.items() if v[k] == "1"))
                            / (10 + sum(weight.values())))
            says_yes[k] = tuple(rate)
    return likely


def learned_spans(df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``row, kind, start, end`` of the candidates that the span classifier accepts."""
    spans = stored(_candidates(df), "span-candidates")
    patterns = {r.votes: r.n for r in spans.groupBy("votes").agg(F.count("*").alias("n")).collect()}
    if not patterns:
        return spans.select("row", "kind", "start", "end")
    likely = F.create_map(*[F.lit(x) for pair in estimate_reliability(patterns).items() for x in pair])
    weighted = spans.withColumn("p", F.element_at(likely, F.col("votes")))
    total = weighted.agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).first()
    # One weight for each feature value, of which there are fewer than a hundred.
    weights = {r.f: math.log((r.yes + 1) / (total.yes + 2)) - math.log((r.no + 1) / (total.no + 2))
               for r in weighted.select("p", F.explode("features").alias("f")).groupBy("f").agg(
                   F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()}
    weight = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    odds = F.aggregate("features", F.lit(math.log((total.yes + 1) / (total.no + 1))),
                       lambda sum_, f: sum_ + F.element_at(weight, f))
    return spans.where(odds >= math.log(threshold / (1 - threshold))).select("row", "kind", "start", "end")


def personal_spans(df: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, exact, learned``: arrays of (kind, start, end), by kind as listed, then start.

    One row for every input row. Missing and empty texts have none. Rows that repeat a key
    share their learned spans, which are then those of any of their texts.
    """
    rows = df.select(F.col(key).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    exact = F.concat(*[F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
        for kind, spans in exact_spans(F.col("text")).items()])
    learned = learned_spans(rows.withColumn("exact", exact)).distinct().groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("learned"))
    return rows.select("row", exact.alias("exact")).join(learned, "row", "left").select(
        F.col("row").alias(key), "exact",
        F.coalesce("learned", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("learned"))


def redact(df: DataFrame, *, text: str = "text") -> DataFrame:
    """``df`` with every personal span replaced by its kind in brackets.

    Spans belong to a text, not to a key, so rows may repeat or lack a key.
    """
    named = df.withColumn("_text", F.md5(text))
    spans = personal_spans(named, key="_text", text=text).select("_text", F.array_sort(F.transform(
        F.concat("exact", "learned"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                         s["kind"].alias("kind")))).alias("_spans"))

    def replace(state: Column, s: Column) -> Column:
        gap = F.substring(F.col(text), state["at"] + 1, F.greatest(F.lit(0), s["start"] - state["at"]))
        name = F.when(s["start"] >= state["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["out"], gap, name).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cleaned = F.aggregate("_spans", start, replace, lambda s: F.concat(
        s["out"], F.substring(F.col(text), s["at"] + 1, F.char_length(text))))
    found = spans.where(F.size("_spans") > 0).dropDuplicates(["_text"])
    return named.join(found, "_text", "left").withColumn(
        text, F.when(F.col("_spans").isNull(), F.col(text)).otherwise(cleaned)).select(df.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents: counts, a digest of the exact spans, and all spans."""
    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = personal_spans(read_table(spark, data_dir, "documents"))
    counts = [F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
              for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("exact")), 256).alias("base_sha256"),
                        joined(F.concat("exact", "learned")).alias("spans"))
