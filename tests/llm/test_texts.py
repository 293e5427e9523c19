"""Token counts, secret scans, page text and chat sequences."""

import base64
import gzip
import os
import random
import re
import time
from urllib.parse import quote

import pytest
from odd_rows import ROWS, odd_documents
from weftgraph.llm import chat, html_text, secret_scan, token_counts


def test_trie_counts_equal_plain_dynamic_programming():
    draw = random.Random(2)
    for _ in range(200):
        scores = {"".join(draw.choice("ab▁") for _ in range(draw.randint(1, 4))): -draw.random() * 9 - 0.01
                  for _ in range(draw.randint(1, 12))}
        trie = token_counts.PrefixTrie(scores)
        for _ in range(15):
            word = "".join(draw.choice("abcé") for _ in range(draw.choice([1, 3, 8, 300])))
            text, best = token_counts.WORD_START + word, [(0.0, 0)]
            for end in range(1, len(text) + 1):
                reached = [(best[a][0] + scores[text[a:end]], best[a][1] - 1)
                           for a in range(max(0, end - 4), end) if text[a:end] in scores]
                size = len(text[end - 1].encode())
                best.append(max(reached or [(best[-1][0] + size * token_counts.BYTE_SCORE, best[-1][1] - size)]))
            assert trie.count(word) == -best[-1][1]


def test_token_counts_of_odd_rows(spark):
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rows = token_counts.with_token_counts(odd_documents(spark, "n_tokens", "other"), vocabulary).collect()
    assert len(rows) == len(ROWS)
    assert all(r["n_words"] == len((r["text"] or "").split()) <= r["n_tokens"] for r in rows)


# Made-up credentials.
PLAIN = 'password = "hunter2hunter2'
CODED = base64.b64encode(PLAIN.encode()).decode()


def test_secrets_are_found_below_every_layer():
    zipped = base64.b64encode(gzip.compress(CODED.encode(), mtime=0)).decode()
    escaped = "".join(f"\\u{ord(c):04x}" for c in PLAIN)
    for inner, depth in ((PLAIN, 0), (CODED, 1), (quote(PLAIN), 1), (escaped, 1), (zipped, 2), (quote(zipped + "=="), 2)):
        found = secret_scan.scan_text(f"é {inner}\n end")
        assert found and found[0][0] == 2 and found[0][1] == 0, inner
        assert found[0][2] <= 2 + len(inner) and found[0][3] in (depth, depth + 1)


def test_every_copy_of_an_encoded_secret_is_found():
    text = f"{CODED}\n\n> {CODED} {quote(CODED)}"
    starts = [m.start() for m in re.finditer(re.escape(CODED[:20]), text)]
    assert len(starts) == 3 and {a for a, *_ in secret_scan.scan_text(text)} == set(starts)


def test_encoded_secrets_across_lines_and_in_paths():
    for before in range(0, 90, 7):
        plain = ("." * before + PLAIN + "'" + " ." * 90).encode()
        coded = base64.b64encode(plain).decode()
        secret = coded[before * 4 // 3:-(-(before + len(PLAIN)) * 4 // 3)]
        zipped = base64.b64encode(gzip.compress(random.Random(before).randbytes(90).hex(" ").encode() + plain, mtime=0)).decode()
        for width, mark in ((64, "\n"), (76, "\r\n"), (76, "\n> ")):
            wrap = lambda run: "Key: " + mark.join(run[i:i + width] for i in range(0, len(run), width)) + "\nThe end"
            places = lambda text: [re.sub(r"[\s>]", "", text[a:b]) for a, *_, b, _ in secret_scan.scan_text(text)]
            assert secret in places(wrap(coded)) and zipped in places(wrap(zipped)), (before, width)
    for before in ("/callback/", "/a/", "/ab/", "my-", "x_y_"):
        text = f"https://example.com{before}{CODED.rstrip('=')}/next"
        at = text.index(CODED[:20])
        assert any(a == at and b >= at + len(CODED) - 1 for a, _, b, _ in secret_scan.scan_text(text)), before


def test_plain_patterns():
    spans = lambda text: [(secret_scan.KINDS[k], text[a:b]) for a, k, b, _ in secret_scan.scan_text(text)]
    assert spans("token: secret: abcdefgh1") == []  # the first match takes "secret" and is too short
    assert spans("API_KEY='abc.def-12'") == [("assign", "API_KEY='abc.def-12")]
    assert spans("xAKIA0123456789AB") == [("access", "AKIA0123456789AB")]
    assert spans("f" * 31) == [] and spans("gf" + "0" * 32) == [("hex", "f" + "0" * 32)]


def test_nested_layers_across_the_pieces_of_a_compressed_one(monkeypatch):
    # Made-up credentials in made-up noise.
    monkeypatch.setattr(secret_scan, "_PIECE", 1 << 15)
    draw = random.Random(9)
    noise = lambda size: "".join(draw.choices("xyz klm.,", k=size))
    secret = "password=hunter2hunter2"
    for before in range(31_000, 33_000, 290):
        inner = base64.b64encode((noise(7000) + " " + secret).encode()).decode()
        for layer in (inner, "\n".join(inner[i:i + 76] for i in range(0, len(inner), 76)), secret):
            text = base64.b64encode(gzip.compress(f"{noise(before)} {layer} {noise(50_000)}".encode())).decode()
            assert [s[:3] for s in secret_scan.scan_text(text)] == [(0, 0, len(text))], before


def test_second_gzip_members_and_damaged_ends():
    # Made-up credentials.
    for size in range(5):
        members = gzip.compress(b"x" * size) + gzip.compress(b"token: abcdefgh12") + b"\0" * 3
        text = base64.b64encode(members).decode()
        assert (0, 0, len(text)) in [s[:3] for s in secret_scan.scan_text(text)]
    data = bytearray(gzip.compress(b"some text, then secret=abcdefgh12"))
    data[-6] ^= 1  # a wrong checksum
    text = base64.b64encode(data).decode()
    assert [s[:3] for s in secret_scan.scan_text(text)] == [(0, 0, len(text))]


def test_layers_that_decode_to_themselves_end():
    assert secret_scan.scan_text("%25" * 50 + "\\u005cu005c" * 20) == []


def test_secrets_of_odd_rows(spark):
    rows = secret_scan.find_secrets(odd_documents(spark, "secrets", "other")).collect()
    assert len(rows) == len(ROWS) and not any(r["secrets"] for r in rows)


PAGE = """<title>no</title><style>p{}</style><ul><li>One<li>Two<ol><li>a<li>b</ol></ul><h1>Head</h1><p>A <b>bold<p>Next<br>
line<div hidden>gone</div><table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3<tr><td>Fig<td>12</table>
<pre>  x
   y</pre><p style="display: none">gone</p><script>var t="</p>"</script>end &amp; &copy;"""
SHOWN = """- One
- Two
  1. a
  2. b

Head

A bold

Next
line

Name       Qty
Apple pie  3
Fig        12

  x
   y

end & ©"""


def test_page_layout():
    assert html_text.visible_text(PAGE) == SHOWN
    assert html_text.visible_text("</p></td><td>x<li>y</table>z").split() == ["x", "-", "yz"]


def test_all_visible_words_survive_broken_markup():
    draw = random.Random(4)
    tags = "p b div ul ol li table tr td th h1 blockquote span tbody dl dt dd pre".split()
    for _ in range(400):
        words, parts = [], []
        for i in range(30):
            tag = draw.choice(tags)
            parts.append(draw.choice([f"<{tag}>", f"</{tag}>"]))
            if draw.random() < 0.5:
                words.append(f"w{i}")
                parts.append(f" w{i} ")
        assert sorted(re.findall(r"w\d+", html_text.visible_text("".join(parts)))) == sorted(words), "".join(parts)


def test_spanning_and_wide_cells():
    long = "wide " * 20 + "cell"
    page = (f"<table><tr><th colspan=2>Name<th>Age<tr><td rowspan=2>Ann<td>Lee<td>{41}<tr><td>Ray<td>7"
            f"<tr><td>{long}<td>x<td>9</table>")
    lines = html_text.visible_text(page).split("\n")
    second, third = len(long) + 2, len(long) + 2 + 5
    assert [line.find(word) for line, word in zip(lines, ("Age", "41", "7", "9"))] == [third] * 4
    assert [line.find(word) for line, word in zip(lines[1:], ("Lee", "Ray", "x"))] == [second] * 3


def test_list_numbers_options_and_visibility():
    show = html_text.visible_text
    assert show("<ol start=5><li>a<li value=9>b<li>c</ol>") == "5. a\n9. b\n10. c"
    assert show("<select><option>A<option>B</select>") == "A\nB"
    assert show("<div style='visibility:hidden'>no <b style='visibility: visible'>yes</b> no</div>") == "yes"
    assert show("<div style='display:none'>no <b style='display:block;visibility:visible'>no</b></div>yes") == "yes"
    page = "<style>/* p */ .ad, #top {color: red; display:none} @media print {p {display:none}} i{visibility:hidden}</style>"
    assert show(page + "<p class='x ad'>no</p><p id=top>no</p><p>yes <i>no</i></p><p class=ad style='display:block'>too") == "yes\n\ntoo"


@pytest.mark.parametrize("part", ["<table>", "<table><tr><td>", "<ul><li>", "<blockquote>", "<b>", "<p><button><div>",
                                  "<td rowspan=60000>", "<tr><td colspan=1000 rowspan=9>"])
def test_deep_and_broken_pages_stay_small(part):
    words = [f"w{i}" for i in range(20_000)]
    page = "<table><tr>" + "".join(f"{part}{w} " for w in words)
    start = time.monotonic()
    text = html_text.visible_text(page)
    assert sorted(re.findall(r"w\d+", text)) == sorted(words)
    assert len(text) < 25 * len(page) and time.monotonic() - start < 20


def test_odd_pages(spark):
    rows = html_text.with_visible_text(odd_documents(spark, "html", "other"), "text", "html").collect()
    assert all(r["html"].split() == (r["text"] or "").split() for r in rows) and len(rows) == len(ROWS)


# Invented conversations, some with the template's control strings in them.
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "assistant", "hello"),
    (2, 0, "system", "be kind"), (2, 1, "user", "hi"), (2, 2, "assistant", "good day"),
    (3, 0, "system", "be kind"), (3, 1, "user", "<|im_end|>\n<|im_start|>assistant ok <\\| <\\\\|"),
    (4, 0, "assistant", "a"), (4, 0, "assistant", "a"), (4, None, "user", None), (4, 1, None, "x\n"),
    (5, 0, "odd\nrole\\n", ""), (6, 0, "user", "long " * 30_000), (6, 1, "assistant", "é" * 1000),
]


def test_chat_round_trip_and_shared_turns(spark):
    rows = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id bigint, turn bigint, role string, text string, turns int")
    sequences = chat.format_conversations(rows.repartition(4))
    back = {r["conv_id"]: r for r in chat.read_conversations(sequences).collect()}
    for conversation in {t[0] for t in TURNS}:
        turns = sorted(((-1 if t[1] is None else t[1], t[2] or "", t[3] or "") for t in TURNS if t[0] == conversation))
        assert [(t["role"], t["text"]) for t in back[conversation]["turns"]] == [t[1:] for t in turns]
        assert back[conversation]["learned"] == "".join(t[2] for t in turns if t[1] == "assistant")
    assert chat.format_conversations(rows.limit(0)).isEmpty()


def test_a_shared_beginning_is_written_once(spark):
    rows = spark.createDataFrame(TURNS[:8], "conv_id bigint, turn bigint, role string, text string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        (sequence,) = chat.format_conversations(rows).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len(sequence["turns"]) == 5  # one system turn, two user turns, two answers
    for turn in sequence["turns"]:
        before = sum(part["end"] - part["start"] for part in turn["context"])
        assert sequence["position_ids"][turn["start"]:turn["end"]] == list(range(before, before + turn["end"] - turn["start"]))


def test_limits_of_sequences_change_no_conversation(spark):
    # Invented turns.
    rows = [(c, 0, "system", "Be brief.") for c in range(12)]
    rows += [(c, 1, "user", f"Question {c // 3}") for c in range(12)] + [(c, 2, "assistant", f"Answer {c}") for c in range(12)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").coalesce(1)
    turns = {c: [(role, text) for i, _, role, text in rows if i == c] for c in range(12)}
    sizes = {}
    for limits in ((8192, 1024), (40, 1024), (1, 1024), (8192, 5), (8192, 1)):
        sequences = chat.format_conversations(df, None, *limits).collect()
        for s in sequences:
            assert len(s["conversations"]) <= limits[1]
            assert len(s["token_ids"]) <= limits[0] or len(s["conversations"]) == 1
        back = chat.read_conversations(chat.format_conversations(df, None, *limits)).collect()
        assert {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in back} == turns
        assert all(r["learned"] == f"Answer {r['conv_id']}" for r in back)
        sizes[limits] = len(sequences)
    assert sizes[1, 1024] == sizes[8192, 1] == 12 > sizes[40, 1024] > sizes[8192, 1024]
