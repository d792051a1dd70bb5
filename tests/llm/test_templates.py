"""Benchmark leaks among made-up documents."""

from tenantlab.llm.templates import drop_leaks, find_leaks

QUESTION = (
    "A train leaves at 9 and covers 120 km before Anna meets it at the second station. "
    "How long did Anna wait when the train needs 3 hours for the whole way?"
)
OTHER = "the quick brown fox jumps over the lazy dog while seven small birds sing in a very old tree"


def test_leaks_with_other_numbers_and_names(spark):
    changed = QUESTION.replace("Anna", "Boris").replace("120 km", "75 miles").replace("3 hours", "8 days")
    mixed = QUESTION.replace("Anna meets", "Boris meets")
    docs = [
        (1, f"{OTHER}.\n{QUESTION} {OTHER}"),
        (2, f"{OTHER} {changed}"),
        (3, mixed),
        (4, OTHER),
        (5, None),
        (6, ""),
        (7, QUESTION.upper()),
        (8, "1 2 3 4 5 6 7 8 9 10 " * 200),
        (9, " ".join(QUESTION.split()[:12])),
        (1, f"{OTHER}.\n{QUESTION} {OTHER}"),
        (None, QUESTION),
    ]
    docs = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, item_id int")
    items = [(10, QUESTION), (10, QUESTION), (11, "short one"), (12, None), (13, "7 8 9 1 2 3 4 5 6 7"), (None, OTHER)]
    items = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in find_leaks(docs, items).collect()}
    assert set(got) == {(1, 10), (2, 10), (7, 10)}
    assert got[1, 10].changed == 0 and got[1, 10].share == 1
    assert got[2, 10].changed == 5
    kept = drop_leaks(docs, items)
    assert kept.columns == docs.columns
    # The question also goes where the document has no id.
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [3, 4, 5, 6, 8, 9]
    assert find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0


def test_copies_of_short_items_and_of_items_full_of_numbers(spark):
    numbers = "Find the sum of 12, 15, 18, 21, 24, 27, 30 and 33"
    capital = "What is the capital of Australia?"
    docs = [
        (1, f"{OTHER}. {numbers}. {OTHER}"),
        (2, f"{OTHER}, What is the capital of Australia? {OTHER}"),
        (3, f"{OTHER}. Find the sum of 12, 15, 18, 21, 24, 27, 30 and 34"),
        (4, f"{OTHER}. What is the capital of Australian wine?"),
        (5, None),
        (6, "who wrote hamlet"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = [(1, numbers), (2, capital), (3, "?!"), (4, None), (5, "Who wrote Hamlet?")]
    items = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.share, r.changed) for r in find_leaks(docs, items).collect()}
    assert got == {(1, 1): (1, 0), (2, 2): (1, 0), (6, 5): (1, 0)}


def test_items_of_a_word_or_two_count_only_alone(spark):
    docs = ["Photosynthesis takes place in leaves.", "Name it.\nphotosynthesis\nIt needs light.", "A test. Solar power? Yes.", "solar power plants"]
    docs += ["long " * 40_000 + "solar power"]
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "Photosynthesis"), (2, "Solar power")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(1, 1), (2, 2)}


def test_leaks_with_values_of_other_lengths_and_added_words(spark):
    longer = QUESTION.replace("Anna", "Mary Ann").replace("120 km", "1,200 km").replace("3 hours", "2.5 hours")
    docs = [
        (1, f"{OTHER}. {longer}"),
        (2, f"{OTHER}. {QUESTION.replace('second station', 'second railway station')}"),
        (3, QUESTION.replace("Anna meets", "Mary Ann meets")),
        (4, f"{OTHER} 5 7. {QUESTION} 8 {OTHER}"),
    ]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = [(1, QUESTION), (2, f"7 birds and Anna sat on the old fence while {OTHER} and then there were 7")]
    docs = docs.union(spark.createDataFrame([(5, f"Number 12 {items[1][1]} 9 times")], docs.schema))
    items = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.changed for r in find_leaks(docs, items).collect()}
    assert got == {(1, 1): 3, (2, 1): 0, (4, 1): 0, (5, 2): 0}
