"""Small document tables with everything that real ones bring: nulls, empty and
very long texts, repeated rows, and columns named like the operators' own."""

WORDS = "the quick brown fox jumps over a lazy dog and then the old cat sleeps in warm sun near".split()


def sentence(start: int, count: int) -> str:
    return " ".join(WORDS[(start * 7 + i * (1 + start % 5)) % len(WORDS)] + str(start) * (i % 3 == 0) for i in range(count))


ROWS = [
    (1, None, "a", "x", "x"),
    (2, "", "a", "x", "x"),
    (3, " \n\t ", None, None, None),
    (4, sentence(4, 40), "b", "x", None),
    (4, sentence(4, 40), "b", "x", None),
    (5, sentence(4, 40), "a", "x", "x"),
    (6, sentence(6, 30), None, None, "x"),
    (7, " ".join(sentence(i, 50) for i in range(4000)), "a", "x", "x"),
    (8, "x" * 300_000, "b", None, None),
    (None, sentence(9, 25), "b", "x", "x"),
    (None, None, None, None, None),
]
SCHEMA = "doc_id bigint, text string, source string, {0} string, {1} string"


def odd_documents(spark, clash: str, other: str, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA.format(clash, other)).repartition(3)
