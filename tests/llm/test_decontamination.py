from __future__ import annotations

from pyspark.sql import functions as F

from larkspur.llm.decontamination import benchmark_leaks, contained_items, without_benchmark

# Questions made up for these tests.
QUESTION = ("A train leaves the station with 12 wagons and Alice counts 12 of them before it is 40 km away "
            "from the old bridge near the river")


def leaks(spark, docs, items):
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed_values for r in contained_items(docs, bench).collect()}


def test_exact_and_reparameterised_questions(spark, docs_of):
    other = QUESTION.replace("12", "15").replace("Alice", "Bertha").replace("40 km", "33 miles")
    mixed = QUESTION.replace("12", "15", 1)
    docs = docs_of([f"So. {QUESTION}. The end", other, mixed, QUESTION[:60], "something else entirely " * 9, None, ""])
    got = leaks(spark, docs, [QUESTION, "too short", None, ""])
    assert got == {(0, 0): 0, (1, 0): 4}


def test_other_places_do_not_hide_a_copy(spark, docs_of):
    # Made-up texts: windows that recur inside the item, and a second copy with one number changed.
    sums = "What is 3 plus 3 plus 3 plus 4"
    docs = docs_of([sums, f"{QUESTION}. Once more: {QUESTION.replace('12', '15', 1)}", sums.replace("3", "5", 1)])
    assert leaks(spark, docs, [QUESTION, sums]) == {(0, 1): 0, (1, 0): 0}


def test_other_names_at_sentence_starts_and_other_cases(spark, docs_of):
    # A made-up question.
    item = ("Alice has 12 apples and Carol has none. Alice gives 5 kg of them away. Bob then asks her for the rest. "
            "Bob and Carol share what they got. The two are happy. The apples are gone and the day ends")
    renamed = item.replace("Alice", "Dora").replace("Bob", "Emil").replace("Carol", "Fay")
    docs = docs_of([item, renamed, item.lower(), item.upper(), item.title(), item.replace("The two", "These two"),
                    item.replace("Alice", "Dora", 1)])
    assert leaks(spark, docs, [item]) == {(0, 0): 0, (1, 0): 3, (2, 0): 0, (3, 0): 0, (4, 0): 0, (5, 0): 0}


def test_finds_what_a_plain_search_finds(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    items = spark.read.parquet(f"{mid_dir}/benchmark.parquet").collect()
    want = {(d.doc_id, i.item_id) for d in docs.collect() for i in items if i.text in d.text}
    got = {(r.doc_id, r.item_id) for r in benchmark_leaks(spark, mid_dir).collect()}
    assert want and want == got


def test_remaining_documents_and_empty_tables(spark, docs_of):
    docs = docs_of([QUESTION, "clean", None, QUESTION + " again " * 60_000])
    bench = spark.createDataFrame([(1, QUESTION), (1, QUESTION)], "item_id long, text string")
    kept = without_benchmark(docs.union(docs), bench)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1, 2, 2]
    assert set(kept.columns) == set(docs.columns)
    assert without_benchmark(docs, bench.limit(0)).count() == 4
    assert without_benchmark(docs.withColumn("doc_id", F.lit(None).cast("long")), bench).count() == 2
    assert contained_items(docs.limit(0), bench).count() == 0
