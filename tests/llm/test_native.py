"""Sharding, quality rules and surrogates, which are column expressions."""

import random
import re
import zlib

from odd_rows import ROWS, odd_documents
from pyspark.sql import functions as F
from weftgraph.llm import quality, sharding, surrogates


def jump_hash(key: int, shards: int) -> int:
    bucket, jump = -1, 0
    while jump < shards:
        bucket = jump
        key = (key * 2862933555777941757 + 1) % 2**64
        jump = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def test_shards_match_the_published_hash(spark):
    for shards in (1, 2, 24, 1000):
        rows = spark.range(-200, 200).select(F.xxhash64("id"), sharding.jump_shard(F.xxhash64("id"), shards)).collect()
        assert all(jump_hash(key % 2**64, shards) == shard for key, shard in rows)


def test_manifest_of_odd_rows(spark):
    docs = odd_documents(spark, "shard", "slot")
    rows = sharding.shard_manifest(docs, 3, slices=4).collect()
    assert len(rows) == len(ROWS)
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows)
    checks = {(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in ROWS}
    assert {(r["doc_id"], r["size"], r["text_crc32"]) for r in rows} == checks
    assert sharding.shard_manifest(docs.limit(0), 3).isEmpty()


def measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i:i + 8]), []).append(i)
    repeated = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_measures_of_whole_texts(spark):
    extra = [(20, "a b c d e f g h " * 5, None, None, None), (21, "#1 é|\nx\n\n x\nx\n \n", None, None, None),
             (22, "k " * 9, None, None, None), (23, "one two three four five six seven eight", None, None, None)]
    docs = odd_documents(spark, "n_words", "kept", ROWS + extra)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for r in quality.judge(docs).collect():
        assert tuple(r[n] for n in names) == measures(r["text"] or ""), r["doc_id"]
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_rules_decide_and_rows_stay_whole(spark):
    docs = odd_documents(spark, "n_words", "kept")
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {4, 5, 6} <= {r["doc_id"] for r in kept.collect()}
    assert quality.keep_good(docs, rules=(quality.Rule("n_words", low=10**9),)).isEmpty()
    assert quality.keep_good(docs.limit(0)).isEmpty()


def test_stop_words_are_asked_only_of_languages_with_a_list(spark):
    russian = ("Утром старый рыбак вышел к реке, проверил сети и долго смотрел на воду. Потом он вернулся домой, "
               "затопил печь, сварил уху и позвал соседей к столу.")
    greek = ("Το πρωί ο γέρος ψαράς πήγε στο ποτάμι, κοίταξε τα δίχτυα του και κάθισε πολλή ώρα δίπλα στο νερό. "
             "Μετά γύρισε σπίτι, άναψε φωτιά και έφτιαξε σούπα.")
    polish = ("Rano stary rybak poszedł nad rzekę, sprawdził sieci oraz długo patrzył na wodę. Potem wrócił do domu, "
              "rozpalił ogień, ugotował zupę i zaprosił sąsiadów.")
    listed = " ".join(f"item{i} price{i}" for i in range(20))
    figures = " ".join(f"{i}{i + 1}{i + 2}" for i in range(300, 360)) + " утром старый рыбак вышел к реке"
    numbers = spark.createDataFrame([(1, figures), (2, figures[:-32])], "doc_id int, text string")
    assert {r["doc_id"]: r["has_stop_list"] for r in quality.with_measures(numbers).collect()} == {1: False, 2: True}
    rows = [(1, russian, "ru"), (2, greek, None), (3, polish, "pl"), (4, listed, "en"), (5, listed, None), (6, "☃☃ " * 2 + listed, "de-AT")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == {1, 2, 3}
    assert {r["doc_id"] for r in quality.judge(docs.drop("lang")).where("kept").collect()} == {1, 2}


# Invented contact data.
PRIVATE = [
    (1, "Call +1 (017) 555-7713 or mail Ana.Diaz@mail7.example.com about card 4845 1681 1440 7329."),
    (2, "4845168114407329; ana.diaz@MAIL7.example.com; +1-(017)-555-7713; 10.1.2.3 and 10.1.2.30"),
    (3, "Frau Anna Schmidt met Herr Schmidt. Господин Иван Петров left at 10:30 in 2024."),
    (4, "Nothing private: 3.14, 1,000 and the year 1999."),
    (5, None), (6, ""), (None, "ana.diaz@mail7.example.com"), (None, "ana.diaz@mail7.example.com"),
]


def test_surrogates_keep_kind_format_and_identity(spark):
    docs = spark.createDataFrame([(*r, 7) for r in PRIVATE], "doc_id bigint, text string, n_entities int")
    rows = surrogates.pseudonymise(docs, "key").collect()
    assert len(rows) == len(PRIVATE)
    new = {r["doc_id"]: r["text"] for r in rows}
    assert (new[4], new[5], new[6]) == (PRIVATE[3][1], None, "")
    for original in ("555-7713", "Diaz", "4845", "10.1.2.3", "Schmidt", "Anna", "Петров"):
        assert not any(original in (text or "") for text in new.values())
    card = re.search(r"card (\d{4} \d{4} \d{4} \d{4})\.", new[1])[1]
    phone = re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}", new[1])[0]
    mail = re.search(r"\S+@example\.org", new[1])[0]
    assert new[2].startswith(card.replace(" ", "") + "; " + mail)
    assert re.sub(r"\D", "", phone) in re.sub(r"\D", "", new[2]) and new[None] == mail
    one, two = re.search(r"([\d.]+) and ([\d.]+)$", new[2]).groups()
    assert one != two and all(0 < int(n) < 255 for n in one.split("."))
    given, family, again = re.match(r"Frau (\w+a) (\w+t) met Herr (\w+)\.", new[3]).groups()
    assert family == again and re.search(r"Господин [А-Яё][а-яё]+н [А-ЯЁ][а-яё]+в left at 10:30 in 2024", new[3])


def test_all_words_of_a_name_and_later_mentions(spark):
    # Invented people.
    texts = ["Mr John Paul Smith's car. John Smith left; SMITH, Paul and Smith-led teams stay. Smithy and a smith too.",
             "Herr Dr. Anna-Lena O'Neill Weber met Anna. Dr. Weber saw Anna-Lena and O'Neill.",
             "Smith and John have no title here."]
    rows = surrogates.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").collect()
    new = {r["doc_id"]: r["text"] for r in rows}
    name = r"([\w'-]+)"
    john, paul, smith = re.match(r"Mr (\w+) (\w+) (\w+)'s car", new[0]).groups()
    assert len({john, paul, smith, "John", "Paul", "Smith"}) == 6
    assert new[0].endswith(f"{john} {smith} left; {smith}, {paul} and {smith}-led teams stay. Smithy and a smith too.")
    first, second, last = re.match(rf"Herr Dr\. {name} {name} {name} met Anna\. Dr", new[1]).groups()
    assert new[1].endswith(f"Dr. {last} saw {first} and {second}.") and "Weber" not in new[1]
    assert new[2] == texts[2]
    assert {r["doc_id"]: r["n_entities"] for r in rows} == {0: 8, 1: 6, 2: 0}


def test_random_texts_with_names_in_any_case(spark):
    """Names made up here, with a title, without one, in capitals and hyphenated."""
    draw = random.Random(3)
    parts = ["Bob", "Maria", "Smith", "Carl", "Weber", "Ann"]
    others = ["met", "and", "left with", "spoke,", "slept.", "order 1712345678901 of", "Yesterday"]
    texts = ["Mr Bob SMITH-MARIA met Mr SMITH and Mr MARIA. SMITH-MARIA spoke, Smith left with Carl; MARIA and Bob slept."]
    for _ in range(60):
        words = []
        for _ in range(draw.randint(4, 14)):
            name = "-".join(draw.sample(parts, draw.choice((1, 1, 2))))
            name = name.upper() if draw.random() < 0.4 else name
            words += [draw.choice(("Mr ", "", "", "Herrn ")) + name, draw.choice(others)]
        texts.append(" ".join(words))
    rows = surrogates.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").collect()
    new = {r["doc_id"]: r["text"] for r in rows}
    stands_for, name = {}, r"[^\W\d]+(?:-[^\W\d]+)*"
    for i, text in enumerate(texts):
        chains = re.findall(r"(?:Mr|Herrn)((?: [A-Z][\w-]*)+)", text)  # every capitalised word after a title
        titled = sorted({n.lower() for chain in chains for n in chain.split()} - {"mr", "herrn"}, key=len, reverse=True)
        known = rf"(?<![^\W_])(?=[A-Z])(?i:{'|'.join(titled) or '(?!)'})(?![^\W_])"
        kept = re.split(known, text)
        mentions = re.findall(known, text)
        at = 0
        for piece, mention in zip(kept, [*mentions, None]):
            assert new[i].startswith(piece, at), (text, new[i])
            at += len(piece)
            if mention:
                surrogate = re.compile(name if "-" in mention else r"[^\W\d]+").match(new[i], at)[0]
                assert stands_for.setdefault(mention.lower(), surrogate.lower()) == surrogate.lower(), (text, new[i])
                at += len(surrogate)
        assert at == len(new[i])
    assert len(set(stands_for.values())) == len(stands_for) and not set(stands_for) & set(stands_for.values())


def test_long_numbers_other_than_cards_stay(spark):
    # Invented numbers; only the second has a card's check digit.
    texts = ["At 1712345678901 order 4845 1681 1440 7328 came.", "Card 4845-1681-1440-7329, order 12345678901234567."]
    rows = surrogates.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").collect()
    new = {r["doc_id"]: (r["text"], r["n_entities"]) for r in rows}
    assert new[0] == (texts[0], 0)
    assert re.fullmatch(r"Card \d{4}-\d{4}-\d{4}-\d{4}, order 12345678901234567\.", new[1][0])
    assert new[1][1] == 1 and "4845-1681" not in new[1][0]


def test_national_phone_numbers(spark):
    # Invented numbers.
    phones = ["555-123-4567", "1-800-555-0199", "1.800.555.0199", "555.123.4567", "020 7946 0958", "01 23 45 67 89",
              "030/12345678", "07700 900123", "8 800 555 35 35", "138 1234 5678", "11 98765-4321", "98765 43210"]
    others = ["2024-01-15 10:30", "2024-01-15 1030", "15.01.2024 10:30", "01-02-2024 10", "01/02/2024 11:15:20",
              "2024-01-15-09-30", "3.1415926535", "0.1234567890", "1234567.891", "3.141 592 6535", "1 234 567 890",
              "12,345,678,901", "15 2019 2020", "1999-2000", "10 20 30 40 50", "1234567890"]
    texts = [f"Call {p}, or not." for p in phones] + ["555-123-4567 555-123-4568"] + [f"On {o}, or not." for o in others]
    rows = surrogates.pseudonymise(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), "key").collect()
    new = {r["doc_id"]: r for r in rows}
    for i, text in enumerate(texts):
        phone = i <= len(phones)
        assert new[i]["n_entities"] == phone + (i == len(phones)) and (new[i]["text"] != text) == phone, text
        assert re.sub(r"\d", "0", new[i]["text"]) == re.sub(r"\d", "0", text)


def test_colliding_draws_are_resolved(spark):
    entities = spark.createDataFrame([("given", a + b) for a in "bcdfgh" for b in "aeiou"], "kind string, entity string")
    given = surrogates.assign_surrogates(entities, "key").collect()
    assert len(given) == 30 == len({r["surrogate"] for r in given})
    assert not {r["surrogate"] for r in given} & {r["entity"] for r in given}


def test_documents_without_entities(spark):
    docs = odd_documents(spark, "kind", "entity")
    assert surrogates.pseudonymise(docs, "key").where("n_entities > 0").isEmpty()
    assert surrogates.pseudonymise(docs.limit(0), "key").isEmpty()
