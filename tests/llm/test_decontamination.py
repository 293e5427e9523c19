import random

from odd_rows import ROWS, odd_documents, sentence
from pyspark.sql import functions as F
from weftgraph.llm import decontamination
from weftgraph.llm.automaton import SuffixAutomaton
from weftgraph.llm.decontamination import find_leaks, remove_leaks, without_spans, words_of


def test_automaton_finds_what_comparing_all_windows_finds():
    draw = random.Random(1)
    for _ in range(1500):
        letters = [b"a", b"b", b"c"][:draw.randint(1, 3)]
        items = [(str(i), [draw.choice(letters) for _ in range(draw.randint(0, 9))]) for i in range(draw.randint(0, 5))]
        words = [draw.choice([*letters, b"z"]) for _ in range(draw.randint(0, 30))]
        window = draw.randint(1, 5)
        hit, names = set(), set()
        for name, item in items:
            size = min(window, len(item))
            runs = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in runs:
                    hit |= set(range(i, i + size))
                    names.add(name)
        spans, found = SuffixAutomaton(items, window).scan(words)
        assert found == names
        assert {i for a, b in spans for i in range(a, b)} == hit


def test_coverage_limit_counts_parts_of_short_items():
    half = SuffixAutomaton([("i", [b"a", b"b", b"c", b"d"])], 10, coverage=0.5)
    assert half.scan([b"x", b"b", b"c"]) == ([(1, 3)], {"i"})
    assert half.scan([b"b", b"x"]) == ([], set())


def test_spans_are_cut_up_to_the_next_word():
    text = "One, TWO; three! four.".encode()
    assert words_of(text) == [b"one", b"two", b"three", b"four"]
    assert without_spans(text, [(1, 3)]) == b"One, four."


def test_removal_does_not_depend_on_the_number_of_blocks(spark, monkeypatch):
    texts = [f"{c}1 {c}2 {c}3 {c}4" for c in "abcdefgh"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")
    blocks = items.select("text", F.pmod(F.xxhash64("text"), F.lit(2)).alias("block")).collect()
    one, two = (next(r["text"] for r in blocks if r["block"] == b) for b in (0, 1))
    around = lambda outer, inner: f"x {outer[:5]} {inner} {outer[6:]} y"
    docs = spark.createDataFrame([(1, around(one, two)), (2, around(two, one)), (3, "x y"), (4, None),
                                  (5, around(one, two)[2:-2])], "doc_id int, text string")
    for size in (decontamination.BLOCK_BYTES, sum(map(len, texts))):
        monkeypatch.setattr(decontamination, "BLOCK_BYTES", size)
        left = {r["doc_id"]: r["text"] for r in remove_leaks(docs, items, window=4).collect()}
        assert left == {1: "x y", 2: "x y", 3: "x y", 4: None}, size


def test_odd_rows_and_removal(spark):
    items = spark.createDataFrame([(10, sentence(6, 12)), (9, "Lazy4 ... dog"), (None, None), (11, "")],
                                  "item_id bigint, text string")
    docs = odd_documents(spark, "items", "n_hit")
    found = {(r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in find_leaks(docs, items).collect()}
    assert (6, 30, 12, ("10",)) in found and (1, 0, 0, ()) in found and (None, 0, 0, ()) in found
    assert find_leaks(docs, items).count() == len(ROWS)
    whole = spark.createDataFrame([(1, sentence(6, 30))], "item_id bigint, text string")
    cleaned = remove_leaks(docs, whole)
    assert cleaned.columns == docs.columns
    assert cleaned.count() == len(ROWS) - 1 and cleaned.where("doc_id = 6").isEmpty()
    assert find_leaks(remove_leaks(docs, items), items).where("n_hit > 0").isEmpty()


def test_empty_tables(spark):
    docs, none = odd_documents(spark, "a", "b"), spark.createDataFrame([], "item_id bigint, text string")
    assert find_leaks(docs, none).where("n_hit > 0").isEmpty()
    assert remove_leaks(docs.limit(0), none).isEmpty()
