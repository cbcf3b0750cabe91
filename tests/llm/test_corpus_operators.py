"""Corpus operators against plain versions, on small texts with odd rows."""

import os
import random
import re
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm.byte_cnn import fit, score_documents
from starmart.llm.hash_ring import ring_shards
from starmart.llm.line_templates import drop_recurring_lines
from starmart.llm.phrase_index import benchmark_overlap
from starmart.llm.quoted_threads import build_conversations
from starmart.llm.sequence_files import SequenceFile, read_documents, write_sequences
from starmart.llm.source_mix import mix_sources, place_documents, plan_mix, target_sizes, word_count
from starmart.llm.url_templates import judge_urls
from starmart.llm.vector_links import linked_vectors
from starmart.session import fresh_work_dir

WORDS = [f"wört{i}" for i in range(300)]


def documents(spark, rows, columns="doc_id long, text string"):
    return spark.createDataFrame(rows, columns)


def test_ring_fills_all_shards_and_moves_little(spark):
    rows = spark.range(3001).withColumnRenamed("id", "doc_id").withColumn("shard", F.lit(9))
    found = {n: ring_shards(rows, n).toPandas() for n in (7, 8)}
    for n, placed in found.items():
        sizes = placed.groupby("shard").size()
        assert len(sizes) == n and sizes.max() - sizes.min() <= 1
        assert all(sorted(g) == list(range(len(g))) for _, g in placed.groupby("shard").slot)
    both = found[7].merge(found[8], on="doc_id")
    assert (both.shard_x != both.shard_y).mean() < 0.2  # an eighth has to move; a modulus would move seven of eight rows
    assert ring_shards(rows.limit(0), 3).isEmpty()
    assert ring_shards(documents(spark, [(None, "a"), (None, "a"), (1, None)]), 2).count() == 3


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(WORDS, k=rng.randrange(90))), rng.choice(["a", "b", "c", None])) for i in range(800)]
    docs = documents(spark, [*rows, (900, None, "a"), (901, "", "empty")], "doc_id long, text string, source string")
    plan = plan_mix(docs, word_count("text"), (3, 1, 2))
    placed = place_documents(docs, plan).withColumn("size", word_count("text")).toPandas()
    assert len(placed) == len(rows) + 2
    placed["taken"] = placed["size"] * placed.shards.map(len)
    by_source = placed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "size": "sum"})
    assert (abs(by_source.taken - by_source.target) <= 0.002 * by_source["size"] + 1).all()
    assert placed.shards.map(len).max() <= 2
    mixed = mix_sources(docs, word_count("text"), (3, 1, 2))
    assert mixed.columns == docs.columns
    assert mixed.count() == placed.shards.map(len).sum()
    assert mix_sources(docs.limit(0), word_count("text"), (1,)).isEmpty()


def test_copies_of_a_row_can_be_spread(spark):
    rows = spark.createDataFrame([(i, copy) for i in range(2000) for copy in (1, 2)], "doc_id long, copy int")
    placed = ring_shards(rows, 8, key=("doc_id", "copy")).toPandas().pivot(index="doc_id", columns="copy", values="shard")
    assert abs((placed[1] == placed[2]).mean() - 1 / 8) < 0.05


def test_mix_keeps_columns_named_as_in_its_plan(spark):
    names = ["target", "shards", "source_size", "_row", "_shard"]
    docs = documents(spark, [(i, "a b c", "s", *[f"{n}{i}" for n in names]) for i in range(50)], f"doc_id long, text string, source string, {' string, '.join(names)} string")
    mixed = mix_sources(docs, word_count("text"), (1,))
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect()) and not mixed.isEmpty()


def test_paths_that_part_late_are_judged_apart(spark):
    start = "http://example.com/a/b/c/d/e/f/g"
    urls = [f"{start}/bad/{i}" for i in range(40)] + [f"{start}/fine/{i}" for i in range(8)] + [f"http://example.com/{'x/' * 300}end"]
    found = judge_urls(documents(spark, list(enumerate(urls)), "page_id long, url string"), ["example.com/a/b/c/d/e/f/g/bad/"], [])
    assert {r.url for r in found.where("verdict = 'block'").collect()} == set(urls[:40])


def test_classifier_ignores_other_columns(spark):
    docs = documents(spark, [(i, "good text" if i % 2 else "#### ####", 0, 0.5) for i in range(40)], "doc_id long, text string, quality int, score double")
    labels = documents(spark, [(i, i % 2) for i in range(40)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_documents(docs, fit(docs, labels)).collect()}
    assert min(scores[i] for i in range(1, 40, 2)) > max(scores[i] for i in range(0, 40, 2))


def test_targets_share_what_a_full_source_cannot_take():
    assert target_sizes([10, 100, 100], [3, 1, 1], 200, 2).tolist() == [20, 90, 90]


def plain_overlap(text, items):
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        for at in range(max(1, len(own) - 9)) if own else ():
            window = own[at : at + 10]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_passages_match_a_plain_search(spark):
    rng = random.Random(2)
    items = [(i, " ".join(rng.choices(WORDS[:40], k=rng.choice([0, 3, 10, 25])))) for i in range(20)] + [(None, None), (5, "Ä-b")]
    texts = [" ".join(rng.choices(WORDS[:40], k=rng.randrange(200))) for _ in range(60)]
    for i in range(0, 60, 3):
        texts[i] += "!\n" + items[i % 20][1].replace("w", "W").replace(" ", " - ") + "?" + texts[i + 1]
    texts += [None, "", "ä, B ä b", "x " * 30_000, texts[0], texts[0]]
    docs = documents(spark, list(enumerate(texts))).withColumns({"segment": F.lit("s"), "first": F.lit(2)})
    found = {r.doc_id: r for r in benchmark_overlap(docs, documents(spark, items, "item_id long, text string")).collect()}
    known = [(i, t) for i, t in items if i is not None]
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert (found[i].n_words, found[i].n_hit, found[i].item_ids) == plain_overlap(text, known), i
    assert benchmark_overlap(docs.limit(0), documents(spark, items, "item_id long, text string")).isEmpty()


def test_words_out_of_place_are_a_proximity_match(spark):
    docs = documents(spark, [(1, "a b x c d"), (2, "d c x y z b a"), (3, "a b c d")])
    found = benchmark_overlap(docs, documents(spark, [(1, "a b c d")], "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r.n_near) for r in found.collect()} == {1: (0, 1), 2: (0, 0), 3: (4, 0)}


def test_token_files_hold_every_text(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as source:
        definition = source.read()
    tokenizer = Tokenizer.from_str(definition)
    texts = [
        None, "", " ", "  two  spaces ", "a\n\n b\t c", "it's 12 o'clock", "<|endoftext|> x <|endoftext|>", "é\u00a0ü \u2003 x",
        "word " * 3000, "end ", " start", "\x1c a \x1f b", "日本語 テキスト", "a b a b",
    ]
    docs = documents(spark, [(i * 3 % 14, t) for i, t in enumerate(texts)])
    files = write_sequences(docs, fresh_work_dir(spark, "tokens"), definition, length=64)
    start, everything = 0, []
    found = {r.doc_id: r for r in read_documents(spark, files).collect()}
    for doc_id, text in sorted((r.doc_id, r.text or "") for r in docs.collect()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        everything += ids
        row = found[doc_id]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4"))), text
        start += len(ids)
    opened = [SequenceFile(f.removeprefix("file://")) for f in files]
    rows = [file[i] for file in opened for i in range(len(file))]
    assert {len(ids) for ids, _ in rows} == {64}
    assert [x for ids, mask in rows for x in ids[: mask.true_count].tolist()] == everything
    assert read_documents(spark, write_sequences(docs.limit(0), fresh_work_dir(spark, "tokens"), definition)).isEmpty()


def test_vector_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * rng.choice([0.05, 0.3])).tolist(), i % 3 if i % 17 else None) for i in range(300)]
    rows += [(300 + i, rows[1][1], 1) for i in range(5)] + [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [None] * 16, 1), (404, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("links", F.lit(1))
    found = {r.vec_id: r for r in linked_vectors(vectors).collect()}
    usable = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([np.array(rows[i][1], np.float32) for i in usable], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([rows[i][2] for i in usable])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    ids = np.array([rows[i][0] for i in usable])
    lowest = ids.copy()
    for _ in ids:
        lowest = np.where(near, lowest, 10**6).min(axis=1)
    expected = {r[0]: (0, r[0]) for r in rows} | {int(i): (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), lowest)}
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == expected
    assert linked_vectors(vectors.limit(0)).isEmpty()


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(6)
    # Made-up junk: every word is followed by signs.
    rows = [(i, " ".join(w + "***" * (i % 2) for w in rng.choices(WORDS, k=rng.randrange(20, 400)))) for i in range(400)]
    docs = documents(spark, [*rows, (500, None), (501, "")])
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(500, None), (None, 1)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_documents(docs, fit(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 0) for i in range(200, 400)]) > 0.97
    assert scores[500] == scores[501] and 0 <= scores[500] <= 1
    assert score_documents(docs.limit(0), fit(docs, labels.limit(0))).isEmpty()


def test_lines_that_recur_with_other_fields_are_dropped(spark):
    names = ["anna", "bert", "carl", "dora"]
    rows = []
    for i in range(40):
        own = " ".join(random.Random(i).choices(WORDS, k=12))
        rows.append((i, f"Posted on the {i}th by {names[i % 4]}{i} with many kind regards\n{own}\nshort line"))
    copies = [(100 + i, "one text that is copied many times over and over") for i in range(30)]
    docs = documents(spark, [*rows, *copies, (200, None), (201, "")]).withColumn("n_dropped", F.lit("x"))
    found = {r.doc_id: r for r in drop_recurring_lines(docs).collect()}
    assert all(found[i].text == text.split("\n")[1] and found[i].n_dropped == 2 for i, text in rows)
    assert all(found[i].text == text and found[i].n_dropped == 0 for i, text in copies)
    assert found[200].text is None and found[201].text == ""
    assert drop_recurring_lines(docs.limit(0)).isEmpty()


def test_lines_that_recur_word_for_word_are_dropped_whatever_their_length_or_digits(spark):
    common = ["All rights reserved.", "Licensed under CC BY-NC 4.0.", "12", "Top"]
    rows = [(i, "\n".join([f"Note {i}", common[0], "", f"own{i} {WORDS[i]}", *common[1:], *["Rare line"] * (i < 9)])) for i in range(10)]
    found = {r.doc_id: r for r in drop_recurring_lines(documents(spark, rows)).collect()}
    for i, _ in rows:
        assert found[i].text == f"Note {i}\n\nown{i} {WORDS[i]}" + "\nRare line" * (i < 9)
        assert found[i].n_dropped == 4


def test_urls_follow_the_longest_rule_else_their_template(spark):
    urls = [f"https://a.bad.org/spam/{i}" for i in range(40)] + [f"https://a.bad.org/news/{i}" for i in range(40)]
    odd = [None, "", "no scheme/net/", "HTTP://X.NET", "http://x.NET/a", "ftp://ok.example.net/en/?q", "http://planet/a", "x://h?/net/"]
    pages = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string").withColumn("host", F.lit(1))
    found = {r.page_id: r for r in judge_urls(pages, ["net/", "bad.org/spam/1", "bad.org/spam/2"], ["example.net/en/"]).collect()}
    assert len(found) == len(urls + odd)
    rest = [found[80 + i] for i in range(len(odd))]
    assert [(r.host, r.path) for r in rest] == [
        ("", ""), ("", ""), ("", ""), ("x.net", ""), ("x.net", "/a"), ("ok.example.net", "/en/"), ("planet", "/a"), ("h", ""),
    ]
    assert [r.rule for r in rest] == [None, None, None, None, "net/", "example.net/en/", None, None]
    assert {found[i].verdict for i in range(40)} == {"block"}  # most spam pages have no rule of their own
    assert {found[i].verdict for i in range(40, 80)} == {"allow"}
    assert judge_urls(pages.limit(0), ["net/"], ["org/"]).isEmpty()


def test_blocked_sections_say_nothing_about_those_beside_them(spark):
    sections = {f"h{n}.org": {"de": n, "en": 3, "fr": 2, "es": 1} for n in range(4, 12)}
    sections["large.org"] = {"de": 30, "en": 200, "fr": 4, "es": 8, "*": 2}
    urls = [f"https://{host}/{part}/{i}" for host, parts in sections.items() for part, n in parts.items() for i in range(n)]
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    found = judge_urls(pages, ["org/de/"], []).collect()
    assert len(found) == len(urls)
    assert all((r.verdict == "block") == ("/de/" in r.url) for r in found)


def test_quotes_order_replies(spark):
    # A made-up exchange; the fourth message answers the first, and one quotes a lost message.
    rows = [
        ("a", 1, "m", "Who has the key?"), ("b", 2, "m", "> who has  the KEY?\nI do."),
        ("c", 3, "m", ">> Who has the key?\n> I do.\nThanks!"), ("d", 4, "m", "> Who has the key?\nNot me."),
        ("e", 5, "m", "> > I do.\n> gone\nStill here"), ("f", 6, "other", "> I do.\nHm."), ("g", 7, "m", None),
    ]
    messages = spark.createDataFrame(rows, "message_id string, sent long, box string, text string").withColumn("top", F.lit(1))
    found = {r.message_id: (r.conversation_id, r.depth, r.parent_id, r.own_text) for r in build_conversations(messages, "box").collect()}
    assert found == {
        "a": ("a", 0, None, "Who has the key?"), "b": ("a", 1, "a", "I do."), "c": ("a", 2, "b", "Thanks!"),
        "d": ("a", 1, "a", "Not me."), "e": ("a", 2, "b", "Still here"), "f": ("f", 0, None, "Hm."), "g": ("g", 0, None, ""),
    }
    assert build_conversations(messages.limit(0), "box").isEmpty()


def test_deeper_quotes_tell_equal_texts_apart(spark):
    """Made-up mails: two say "Yes", and each gets an answer after both were sent."""
    rows = [
        ("a", 1, "Hi"), ("b", 2, "> Hi\nYes"), ("c", 3, ">> Hi\n> Yes\nMore?"), ("d", 4, ">>> Hi\n>> Yes\n> More?\nYes"),
        ("e", 5, ">>>> Hi\n>>> Yes\n>> More?\n> Yes\nGood"), ("f", 6, ">> Hi\n> Yes\nWhy?"), ("g", 7, "> Yes\nSo?"),
        ("h", None, "> Hi\nUndated"), ("i", 8, "> undated\nWhen?"), ("j", 1, "> Hi\nAt once"),
    ]
    messages = spark.createDataFrame(rows, "message_id string, sent long, text string")
    parents = {r.message_id: r.parent_id for r in build_conversations(messages).collect()}
    assert parents == {"a": None, "b": "a", "c": "b", "d": "c", "e": "d", "f": "b", "g": "d", "h": None, "i": "h", "j": None}


def test_long_conversations_keep_their_order(spark):
    """Made-up mails: one row of 21 answers, and 30 answers to the first mail."""
    chain = [(f"c{i:02}", i, "m", (f"> text {i - 1}\n" if i else "") + f"text {i}") for i in range(22)]
    star = [(f"s{i:02}", 50 + i, "m", f"> text 0\nanswer {i}") for i in range(30)]
    messages = spark.createDataFrame(chain + star, "message_id string, sent long, box string, text string")
    found = build_conversations(messages, "box").collect()
    assert len(found) == 52 and {r.conversation_id for r in found} == {"c00"}
    assert all(r.depth == (r.sent if r.sent < 50 else 1) for r in found)
