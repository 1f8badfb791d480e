"""Text operators against brute-force versions on small made-up rows."""

import collections
import hashlib
import itertools
import random
import re
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from parlance.llm import (chat_format, decontamination, html_text, near_duplicates, packing, personal_data, quality_classifier,
                          quality_rules, repeated_passages, url_filter)
from parlance.llm.mincut import cheapest_labels
from parlance.llm.runindex import repeated_starts

WORD = r"[^\x20\x09-\x0D]+"
#: An extra column whose name operators might use for themselves.
DOCS = "doc_id long, text string, start string"


def made_up(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long, other = made_up(900, 1), made_up(300, 2)
    return [(1, long), (2, long), (3, long[:2000] + " changed " + long[2000:]), (4, other + "\n" + long[500:1200]), (5, None), (6, ""),
            (None, " \t\n"), (7, "one word"), (7, "one word"), (8, "ha ha ha ha " * 40), (9, "a\n\nb\na\n \nb c\nb c"), (10, made_up(20_000, 3))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "x") for i, text in texts], DOCS)


def test_quality_counts(docs, texts):
    def count(text):
        text = text or ""
        words = re.findall(WORD, text)
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))

    rows = quality_rules.score_documents(docs, np.zeros(1024)).collect()
    got = collections.Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in rows)
    assert got == collections.Counter((i, *count(text)) for i, text in texts)
    assert {r["doc_id"] for r in rows if r["kept"]} == {1, 2, 3, 4, 10}
    kept = quality_rules.keep_documents(docs, np.zeros(1024))
    assert kept.columns == docs.columns and kept.count() == 5


def test_quality_score_prefers_what_trusted_text_uses(spark):
    good = [(i, made_up(80, i), "x") for i in range(40)]
    bad = [(100 + i, " | ".join(made_up(80, 500 + i).split()), "x") for i in range(40)]
    docs = spark.createDataFrame(good + bad, DOCS)
    ratios = quality_rules.ngram_log_ratios(docs, spark.createDataFrame([(i,) for i in range(30)], "doc_id long"))
    score = {r["doc_id"]: r["score"] for r in quality_rules.score_documents(docs, ratios).collect()}
    assert max(score[i] for i in range(100, 140)) < min(score[i] for i in range(30, 40))
    assert not quality_rules.ngram_log_ratios(docs, spark.createDataFrame([], "doc_id long")).any()


def test_fingerprints_and_groups(docs, texts):
    def fingerprint(text):
        words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    marked = near_duplicates.with_fingerprint(docs, 4)
    rows = near_duplicates.components(marked.select("doc_id", "fingerprint")).collect()
    assert len(rows) == len(texts)
    prints = [(i, fingerprint(text)) for i, text in texts]
    assert collections.Counter((r["doc_id"], r["fingerprint"] % 2**64) for r in rows) == collections.Counter(prints)
    label = dict(enumerate(range(len(prints))))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a][1] ^ prints[b][1]).bit_count() <= 4:
            old, new = label[b], label[a]
            label = {k: new if v == old else v for k, v in label.items()}
    groups = collections.defaultdict(list)
    for at, (i, _) in enumerate(prints):
        groups[label[at]].append(i)
    expected = collections.Counter((i, min((x for x in ids if x is not None), default=None)) for ids in groups.values() for i in ids)
    assert collections.Counter((r["doc_id"], r["component_id"]) for r in rows) == expected
    assert near_duplicates.keep_one_of_each(docs).count() == len(groups)


def test_fingerprints_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    own = rng.integers(0, 2**63, 500, dtype=np.uint64)
    near = own.copy()
    for i in range(500):
        for bit in rng.choice(64, 4, replace=False):
            near[i] ^= np.uint64(1 << int(bit))
    keys = collections.defaultdict(set)
    for row, key in zip(*near_duplicates.index_keys(np.concatenate([own, near]))):
        keys[row].add(key)
    assert all(keys[i] & keys[i + 500] for i in range(500))


def test_large_buckets_are_cut_without_losing_a_link(spark, monkeypatch):
    chain = [(1 << (4 * i)) - 1 for i in range(15)]  # each 4 bits from the next
    prints = spark.createDataFrame([(p,) for p in chain], "print long")
    for most in (20_000, 2):
        monkeypatch.setattr(near_duplicates, "MAX_BUCKET", most)
        links = {(r["a"], r["b"]) for r in near_duplicates.close_fingerprints(prints).collect()}
        assert links == set(zip(chain, chain[1:]))


def test_repeated_passages(docs, texts):
    length = repeated_passages.LENGTH
    raw = [(i, (text or "").encode()) for i, text in texts]
    often = collections.Counter(text[i:i + length] for _, text in raw for i in range(len(text) - length + 1))
    expected = collections.Counter()
    for i, text in raw:
        gone = set()
        for at in range(len(text) - length + 1):
            if often[text[at:at + length]] > 1:
                gone.update(range(at, at + length))
        expected[i, len(text), len(gone), sum(at - 1 not in gone for at in gone), bytes(b for at, b in enumerate(text) if at not in gone)] += 1
    for most in (1000, 1):
        repeated_passages.MAX_KINDS, before = most, repeated_passages.MAX_KINDS
        rows = repeated_passages.remove_repeats(docs).collect()
        repeated_passages.MAX_KINDS = before
        assert collections.Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows) == expected


def test_run_index_finds_every_repeat():
    rng = random.Random(3)
    for _ in range(200):
        texts = [bytes(rng.choice(b"ab\0") for _ in range(rng.randint(1, 50))) for _ in range(rng.randint(1, 6))]
        often = collections.Counter(t[i:i + 5] for t in texts for i in range(len(t) - 4))
        expected = [[i + 5 <= len(t) and often[t[i:i + 5]] > 1 for i in range(len(t))] for t in texts]
        assert [flags.tolist() for flags in repeated_starts(texts, 5)] == expected


def test_benchmark_windows(spark):
    docs = spark.createDataFrame([(1, "a b c x y", "x"), (2, None, "x"), (3, "", "x"), (None, "Q a B c", "x"), (4, "É b é", "x")], DOCS)
    items = spark.createDataFrame([(7, "A, b. C!"), (8, "b"), (9, None), (10, "...")], "item_id long, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.report(docs, items).collect()}
    assert got == {1: (5, 3, ["7", "8"]), None: (4, 3, ["7", "8"]), 4: (3, 1, ["8"]), 2: (0, 0, []), 3: (0, 0, [])}
    assert {r["doc_id"] for r in decontamination.remove_contaminated(docs, items).collect()} == {2, 3}
    assert decontamination.report(docs, items.limit(0)).where("n_hit > 0").isEmpty()


def test_long_benchmark_windows_are_found_at_every_offset(spark):
    words = made_up(12, 8).split()
    docs = spark.createDataFrame([(i, " ".join(["zz"] * i + words[:10] + ["zz"] * 3), "x") for i in range(14)], DOCS)
    got = decontamination.report(docs, spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")).collect()
    assert [r["n_hit"] for r in got] == [10] * 14


def test_personal_data_spans_and_masks(spark):
    # Made-up addresses and numbers in the shapes that the operator looks for.
    rows = [(i, f"his badge: 10.0.0.{i} é a@b.cc_d@e.ff +49 (30) 1234567", "x") for i in range(8)]
    rows += [(50, "his badge: AB-123456 and 999.1.1.1", "x"), (51, None, "x"), (52, "", "x"), (53, "1.2.3.4 4111 1111 1111 1111", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = {r["doc_id"]: r["spans"] for r in personal_data.with_spans(personal_data.with_mentions(docs)).select(
        "doc_id", personal_data.describe(F.col("_spans")).alias("spans")).collect()}
    assert found[0] == "ip:11:19,email:22:28,email:28:35,phone:36:52"
    assert found[50] == "ip:11:20" and found[51] == found[52] == ""
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask(docs).collect()}
    assert masked[0] == "his badge: <ip> é <email><email> <phone>"
    assert masked[50] == "his badge: <ip> and 999.1.1.1" and masked[51] is None and masked[53] == "<ip> <card>"


def test_unseen_identifiers_are_masked_unless_they_speak_against_their_phrase(spark):
    # Made-up phone, order and card numbers and dates.
    texts = [f"please call me +1 555 010 {i:04}" for i in range(20)] + [f"please call me 555-013-{i:04}" for i in range(20)]
    texts += [f"my order number {i:08}" for i in range(60)] + [f"my order number +1 555 012 {i:04}" for i in range(6)]
    dates = [f"2020-01-{i:02}" for i in range(10, 20)]
    texts += [f"{phrase} {date}" for phrase in ("it was shipped on", "it was paid at", "she came again") for date in dates]
    texts += [f"reached us since {date}" for date in dates] + [f"reached us since +1 555 014 {i:04}" for i in range(10)]
    masked = [r["text"] for r in personal_data.mask(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)).collect()]
    count = collections.Counter(masked)
    assert count["please call me <phone>"] == 40
    assert count["my order number <phone>"] == 6 and count["reached us since <phone>"] == 10


def test_packed_pieces_rebuild_their_texts(docs, texts):
    rows = packing.pack(docs, max_tokens=64, batch_tokens=256, buckets=4).collect()
    pieces = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["piece"]):
        pieces[r["doc_id"]].append(r)
    for i, text in texts:
        if i != 7:  # stands twice
            assert "".join((text or "")[r["start"]:r["end"]] for r in pieces[i]) == (text or "")
            assert all(r["text"] == (text or "")[r["start"]:r["end"]] for r in pieces[i])
            assert sum(r["n_tokens"] for r in pieces[i]) == len(re.findall(WORD, text or ""))
    batches = collections.Counter((r["bucket_tokens"], r["batch"]) for r in rows)
    assert all(size * bucket <= 256 for (bucket, _), size in batches.items()) and len({b for b, _ in batches}) <= 4
    assert packing.pack(docs.limit(0)).isEmpty()


def test_length_bounds_have_the_least_padding():
    rng = np.random.default_rng(0)
    for _ in range(40):
        histogram = np.append(rng.integers(0, 5, 8), 1)

        def cost(bounds):
            return sum(count * min(b for b in bounds if b >= n) for n, count in enumerate(histogram))

        assert cost(packing.best_bounds(histogram, 3)) == min(cost((*c, 8)) for k in range(3) for c in itertools.combinations(range(1, 8), k))


def test_classifier_on_held_out_rows(spark):
    rows = [(i, made_up(60, i) if i % 2 else made_up(60, i).upper() + "!!", "x") for i in range(200)] + [(None, None, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(3, None), (None, 1), (9999, 0)], "doc_id long, label int")
    got = {r["doc_id"]: r for r in quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()}
    assert all(got[i]["predicted"] == i % 2 for i in range(100, 200)) and 0 <= got[None]["score"] <= 1
    nothing = quality_classifier.train(docs, labels.limit(0))
    assert {r["score"] for r in quality_classifier.score(docs, nothing).collect()} == {0.5}


def test_conversations_read_back(spark):
    # Made-up turns that hold the format's own control strings.
    turns = [(1, 2, "assistant", r"<|end|>\<|turn|>"), (1, 1, "user", "a<"), (1, 0, "user", "\\"), (1, 3, "assistant", None), (1, 4, None, "|>"),
             (None, 0, "assistant", "é"), (2, 0, "user", "")]
    formatted = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r["conv_id"]: r for r in formatted.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_trained(
        F.col("formatted"), F.col("loss_runs")).alias("trained")).collect()}
    assert [tuple(t) for t in back[1]["turns"]] == [("user", "\\"), ("user", "a<"), ("assistant", r"<|end|>\<|turn|>"), ("assistant", ""), ("", "|>")]
    assert back[1]["trained"] == r"<|end|>\<|turn|>" and back[None]["trained"] == "é" and back[2]["trained"] == ""


def test_long_and_random_conversations_read_back(spark):
    # Made-up turns of control strings, escapes and characters of every width.
    rng = random.Random(4)
    parts = ["<|turn|>", "<|text|>", "<|and|>", "<|end|>", "<|", "|>", "\\", "\n", " ", "a", "é", "\ufeff", "😀", "user"]
    rows = [(c, t, rng.choice(["user", "assistant", "tool"]), "".join(rng.choices(parts, k=rng.randint(0, 6))) or None)
            for c, n in enumerate([1, 2, 30, 300, 12_000]) for t in range(n)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r["conv_id"]: r for r in chat_format.digest(chat_format.format_conversations(turns)).collect()}
    for conv, row in got.items():
        own = [(role, text or "") for c, _, role, text in rows if c == conv]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert (row["n_turns"], row["loss_chars"]) == (len(own), len(learnt))
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(learnt.encode()).hexdigest()


def test_url_rules(spark):
    rules = spark.createDataFrame([("net", "/", "block"), ("Example.net", "/en/", "allow"), ("a.org", "/x", "block")], "host string, path string, verdict string")
    urls = ["http://Example.NET/en/1?x", "https://m.example.net/fr", "http://net", "x.net/", None, "", "http://b.a.org/xyz#q", "http://ba.org/x", "http://b.a.org/xyz#q"]
    pages = spark.createDataFrame([(i, url, "y") for i, url in enumerate(urls)], "page_id int, url string, rule_host string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got[0] == ("example.net", "/en/1", "example.net/en/", "allow") and got[1] == ("m.example.net", "/fr", "net/", "block")
    assert got[2] == ("net", "", None, "allow") and got[3] == got[4] == got[5] == ("", "", None, "allow")
    assert got[6] == got[8] == ("b.a.org", "/xyz", "a.org/x", "block") and got[7][3] == "allow"
    assert {r["verdict"] for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    clashing = pages.selectExpr("page_id", "url", "1 AS best", "2 AS page", "3 AS judged_url", "4 AS `a.b`", "5 AS host")
    for judged in (url_filter.judge_urls(clashing, rules), url_filter.judge_urls(clashing, rules.limit(0))):
        assert judged.columns == ["page_id", "url", "best", "page", "judged_url", "a.b", "host", "path", "rule", "verdict"]
        assert {tuple(r)[2:6] for r in judged.collect()} == {(1, 2, 3, 4)}


def test_minimum_cut_is_the_cheapest_labelling():
    rng = random.Random(1)
    for _ in range(100):
        n = rng.randint(1, 7)
        gain = [rng.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, rng.randint(0, 6)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(labels):
            return sum(max(0, -g) if on else max(0, g) for g, on in zip(gain, labels)) + sum(w for a, b, w in edges if labels[a] != labels[b])

        assert cost(cheapest_labels(gain, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_article_text(spark):
    page = ('<head><title>t</title></head><body><nav><a href="/">Home</a></nav><div id=cookie-notice><p>We use cookies on this site. Accept.</p></div>'
            '<article><h1>T</h1><p>Hello <b>wor</b>ld\n a < b &amp; c.<p>Yes.<div class="ad">Buy this now, it is very good.</div><p>Next <a href="x>y">link</a>.'
            '</p><div class="comments"><p>Nice article, I liked it very much.</p></div></article><script>var t="</p>";</script><footer>c</footer>')
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<nav>a</nav>")], "page_id int, html string")
    got = {r["page_id"]: r["text"] for r in html_text.with_article_text(rows).collect()}
    assert got == {1: "T Hello world a < b & c. Yes. Next link.", 2: "", 3: "", 4: ""}


@pytest.mark.parametrize("page,text", [
    ('<html class="has-menu"><body class="no-sidebar"><p>Hello there.</p></body></html>', "Hello there."),
    ('<article>Read <a class="comment-link" href="#c">3 comments</a> and then the rest of it.<p>More.</p></article>', "Read and then the rest of it. More."),
    ('<article><p>One <span class="ad"><span>buy</span> now</span> two.<p>A <a id="share">b<a href="/">c</a> d.</article>', "One two. A c d."),
    ('<article><ul><li>One thing. <span class="share">Share<li>Another thing.</ul></article>', "One thing. Another thing."),
    ('<div class="has-sidebar"><article><p>The text.</p><div class="comments"><article><p>Nice text.</p></article></div></article>'
     '<div class="sidebar"><article><p>Another page.</p></article></div></div>', "The text."),
    ('<form class="search-page"><main><p>The text.</p></main></form><aside><article><p>Another page.</p></article></aside>', "The text."),
    ('<article><p>The text.</p></article><div class="related"><article><p>Another page.</p></article></div>', "The text."),
])
def test_names_that_speak_of_the_page_or_a_link_lose_no_text(page, text):
    assert html_text.article_text(page) == text


HEAD, STORY = "<h1>The title of it</h1>", "<p>" + "A sentence that says something. " * 9 + "</p><p>Short</p><p>And this ends it.</p>"
MENU, ADVERT, END = '<div id="topnav"><a href="/">Home</a> us</div>', '<div class="werbung">Buy this fine thing.</div>', '<div class="footer">All rights.</div>'
REMARKS = '<div class="comments">' + "<p>I liked it a lot, thank you.</p>" * 40 + "</div>"


@pytest.mark.parametrize("page", [
    '<form id="aspnetForm">{menu}{advert}<div>{text}</div>{end}</form>', '{menu}<div class="content has-sidebar">{text}</div>{advert}{end}',
    '<div class="page-with-nav">{menu}{text}{advert}</div>{end}', "<article>{menu}{text}{advert}</article>{remarks}",
    '<div class="wrap with-banner">{menu}<div>{text}</div></div>{remarks}'])
def test_names_around_most_of_the_page_lose_no_text(page):
    parts = dict(menu=MENU, advert=ADVERT, end=END, remarks=REMARKS)
    want = " ".join(re.sub("<[^>]*>", " ", HEAD + STORY).split())
    assert html_text.article_text(page.format(text=HEAD + STORY, **parts)) == want


def test_stray_end_tags_take_linear_time():
    start = time.monotonic()
    assert html_text.article_text("<div>" * 50_000 + "</p>" * 50_000 + "The text.") == "The text."
    assert time.monotonic() - start < 20
