"""Corpus operators against brute force, exact round trips and held-out accuracy, on made-up rows."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyloom.llm import chat, ngram_lm, packing, simhash
from tallyloom.llm.clustering import cluster_vectors
from tallyloom.llm.exact_dedup import exact_duplicates
from tallyloom.llm.hard_negatives import hard_negatives
from tallyloom.llm.html import main_text
from tallyloom.llm.language import detect_languages, training_sample
from tallyloom.llm.mixing import mix_sources
from tallyloom.llm.ngram_lm import score_texts, token_chunks
from tallyloom.llm.packing import bin_completion, pack_documents, tokenized_pieces
from tallyloom.llm.quality import quality_scores
from tallyloom.llm.text import words
from tallyloom.llm.toxicity import toxicity_scores
from tallyloom.llm.vector_search import top_matches

SCHEMA = "doc_id long, text string, lang string, source string, salt string, content string"
ENGLISH = "the quick brown fox jumps over lazy dogs while they sleep under old trees".split()
GERMAN = "der schnelle braune fuchs springt über faule hunde während sie unter bäumen schlafen".split()
FRENCH = "le renard brun rapide saute par dessus les chiens paresseux pendant leur sommeil".split()


def corpus(n=120):
    """Made-up documents with copies, odd white space, nulls and a very long text; two columns clash with internal names."""
    rng, rows = random.Random(3), []
    for i in range(n):
        lang, pool = [("en", ENGLISH), ("de", GERMAN), ("fr", FRENCH)][i % 3]
        rows.append((i, " ".join(rng.choices(pool, k=rng.randint(5, 60))), lang, f"s{i % 4}", "x", "y"))
    rows += [(n + i, rows[0][1].replace(" ", "  \t"), "en", None, None, None) for i in range(5)]
    rows += [(n + 5, None, None, None, None, None), (n + 6, "", "en", "s1", "", ""), (n + 7, " \n", "en", "s1", "", "")]
    return rows + [(n + 8, " ".join(rng.choices(ENGLISH, k=30_000)), "en", "s2", "", ""), (n + 9, "12 34", "en", "s2", "", "")]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4).cache()


def test_exact_duplicates(docs, rows):
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }
    assert {tuple(r) for r in exact_duplicates(docs).collect()} == want


def test_mix_meets_targets(docs, rows):
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and got and sorted(map(tuple, got), key=str) == sorted(map(tuple, mix_sources(docs).collect()), key=str)
    total = sum(r["size"] for r in got)
    assert {r["doc_id"]: r["size"] for r in got} == {i: len((text or "").split()) for i, text, *_ in rows}
    by_source = {}
    for r in got:
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 3
        by_source.setdefault(r["source"], []).append(r)
    assert sum(part[0]["target"] for part in by_source.values()) == pytest.approx(total)
    for source, part in by_source.items():
        if source != "s2":  # one text there is larger than the whole target
            assert sum(r["taken"] for r in part) == pytest.approx(part[0]["target"], rel=0.05, abs=5)


def test_near_duplicates_match_brute_force(docs, rows):
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    bits = {i: simhash.fingerprint(text) % 2**64 for i, text, *_ in rows}
    group = {i: i for i in bits}
    for _ in bits:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
        if not changed:
            break
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == bits


def test_dense_fingerprints_are_linked(spark):
    rng = random.Random(5)
    # A ball of fingerprints around one value shares every group of bits, and a far one stands alone.
    values = {sum(1 << b for b in rng.sample(range(64), 2)) for _ in range(300)} | {0, 2**62 - 1}
    values = [v - 2**64 if v >= 2**63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v, v) for v in values], "node long, bits long"), 2)
    linked = {v for r in links.collect() for v in r}
    assert linked == set(values) - {2**62 - 1}


def test_thresholds_are_the_cheapest():
    assert simhash.allocate_thresholds([[0, 5, 9], [0, 50, 90], [0, 5, 60]], -1) == [1, -1, -1]


def test_packing_is_gapless_and_tight(docs):
    got = sorted(pack_documents(docs, 256).collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    at = {}
    for r in got:
        assert r["offset"] == at.get(r["sequence_id"], 0)
        at[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(at.values()) <= 256 and len(at) <= -(-sum(at.values()) // 256) + 2
    assert len({r["doc_id"] for r in got}) == docs.count()


def test_tokens_of_odd_texts(spark):
    # Made-up texts: the name of a special token as ordinary text, and a very long run of spaces.
    texts = ["a <|endoftext|> b", " " * 2_000_000 + "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in tokenized_pieces(docs, 3_000_000).collect()}
    ids = [64, 1279, 91, 437, 1659, 5239, 91, 29, 275, 2]
    assert (got[0]["length"], got[0]["ids_crc32"]) == (10, zlib.crc32(np.array(ids, "<u4").tobytes()))
    assert got[1]["length"] == 2_000_001


def test_words_encoded_once_give_the_ids_of_whole_texts():
    tokenizer = packing.load_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packing.encodes_words_alone(tokenizer)
    words, calls = packing.WordIds(tokenizer), []
    encode = words.encode
    words.encode = lambda text: calls.append(text) or encode(text)
    # Made-up texts: spaces of all kinds around words, marks and digits.
    parts = ["It's", "a", "fox,", "12.", "\n", "", "\u3000", "\t b", "é!", "...", "don't?", "\x1c"]
    for text in [" ".join(p) for p in itertools.product(parts, repeat=3)]:
        first, *rest = packing.BEFORE_WORD.split(text)
        got = b"".join([encode(first), *map(words.__getitem__, rest)])
        assert got == encode(text), repr(text)
    assert len(calls) == len(set(calls)) < 100


def test_fewer_words_at_a_time_give_the_same_tokens():
    texts = pd.Series(["a b a", None, "c " * 20, "a c"])
    read = lambda *at_once: [(h[c].tolist(), n.tolist()) for h, c, n in token_chunks(texts, *at_once)]
    whole, parts = read(), read(5)
    assert len(whole) == 1 < len(parts)
    assert whole[0] == tuple(sum((part[i] for part in parts), []) for i in (0, 1))


def test_frequent_grams_are_read_from_the_filter_once(monkeypatch):
    # Half of these grams differ in their leading bits alone.
    grams = np.arange(1, 1001, dtype=np.uint64) << np.uint64(53)
    grams[::2] += np.arange(500, dtype=np.uint64)
    counts = np.arange(1000) % 90 + 2
    data = np.frombuffer(ngram_lm.filter_segment(grams >> np.uint64(64 - ngram_lm.KEY_BITS), counts), np.uint8)
    reader = lambda: ngram_lm.CountFilter(data, np.array([8 * len(data)], np.uint64))
    levels = reader().levels(grams)
    assert (levels >= ngram_lm.level_of(counts)).all() and (levels == ngram_lm.level_of(counts)).mean() > 0.9

    read, places, again = [], ngram_lm._places, reader()
    monkeypatch.setattr(ngram_lm, "_places", lambda keys, level: read.append(len(keys)) or places(keys, level))
    for part in (slice(9), slice(None), slice(5, 70), slice(None, None, -1)):
        assert (again.levels(grams[part]) == levels[part]).all()
    read.clear()
    assert (again.levels(grams[2::2]) == levels[2::2]).all() and not read


def test_bin_completion_finds_what_best_fit_misses():
    counts = {6: 1, 5: 2, 4: 1, 3: 2, 2: 2}
    plan = bin_completion(counts, 10)
    assert sum(times for _, times in plan) == 3
    assert Counter(n for pieces, times in plan for n in pieces * times) == Counter(counts)


def test_bin_completion_ends_with_part_filled_sequences():
    counts = {23: 7, 34: 4, 40: 6}
    plan = bin_completion(counts, 100)
    assert sum(times for _, times in plan) == 6
    assert Counter(n for pieces, times in plan for n in pieces * times) == Counter(counts)


def test_chat_round_trip():
    rng, marks = random.Random(1), [*chat.DEFAULT.marks(), "\\", "<", "[", "/s>", "a", "\n"]
    for _ in range(2000):
        turns = [
            (rng.choice(["user", "assistant", "system", "", "to<s>ol"]), "".join(rng.choices(marks, k=rng.randint(0, 6))))
            for _ in range(rng.randint(0, 4))
        ]
        parts, _ = chat.segments(turns)
        assert chat.read_back("".join(text for text, _ in parts)) == turns


def test_chat_order(spark):
    # Made-up turns: one conversation in order, one that starts with an answer.
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, "assistant", None), (2, None, None, "z")]
    got = {r["conv_id"]: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1]["valid"] and got[1]["formatted"] == "[INST]a[/INST]<s>b</s>"
    assert not got[2]["valid"] and got[2]["first_fault"] == 0


def test_main_text():
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
    <div class="ad">Buy</div><div id=story><h1>Title</h1><p>A long paragraph of text &amp; more of it\n here.<br><p>Short.</div>
    <div class="comments"><p>A very long comment by some reader that goes on and on and on.</p></div><footer>c</footer>"""
    assert main_text(page) == "Title\nA long paragraph of text & more of it here.\nShort."
    assert [main_text(x) for x in (None, "", "<nav>x</nav>", "plain")] == ["", "", "", "plain"]


@pytest.mark.parametrize("name", ["layout has-sidebar", "with-menu", "no-comments", "site-header-fixed"])
def test_main_text_in_wrappers_named_after_other_parts(name):
    story = "<h1>Title</h1><p>A long paragraph of text and more of it here.</p>"
    side = "<div class=sidebar><p>Some other words.</p></div><div class=related><article>Another story.</article></div>"
    for inner in (f"<article>{story}</article>", f"<div>{story}</div>"):
        page = f"<body><div class='{name}'>{inner}{side if 'article' in inner else ''}</div><footer>c</footer></body>"
        assert main_text(page) == "Title\nA long paragraph of text and more of it here."


def test_main_text_leaves_out_related_stories_in_an_article():
    story = "<div class='body with-ads'><p>A long paragraph of text and more of it here.</p></div>"
    page = f"<body><article>{story}<div class=related><article>Another story.</article></div></article></body>"
    assert main_text(page) == "A long paragraph of text and more of it here."


@pytest.mark.parametrize("tag", ["pre", "blockquote", "section", "ul><li", "table><tr><td"])
def test_main_text_around_one_long_element(tag):
    long = "many words " * 500
    page = f"<body><div><h1>Title</h1><p>Intro</p><{tag}>{long}</{tag.split('>')[0]}><p>End</p></div></body>"
    assert main_text(page) == f"Title\nIntro\n{long.strip()}\nEnd"


def test_top_matches(spark):
    rng = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in rng.integers(-2, 3, 8) / 4]) for i in range(300)]
    odd = [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [0.0] * 8)]
    got = top_matches(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5)
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in [*vectors, odd[3]]}
    want = set()
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in got.collect()} == want


def test_repeated_queries_find_different_matches(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 0.0]), (2, [0.5, 0.0]), (2, [0.5, 0.0]), (3, [0.0, 0.0])]
    got = top_matches(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=2)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 1024 * 1024), (0, 2, 2, 1024 * 512)]


def vector_rows(n=400, width=64, step=8):
    """Vectors with many ties, repeated ones, and rows that take no part; a third have one label."""
    rng = np.random.default_rng(7)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, width) / step], int(i % 3 and i % 5)) for i in range(n)]
    rows += [(n + i, rows[i][1], rows[i][2]) for i in range(20)]
    odd = [(n + 20, None, 1), (n + 21, [None] * width, 1), (n + 22, [float("nan")] * width, 1), (n + 23, [], 1)]
    return rows, odd


def test_clusters_match_plain_rounds(spark):
    rows, odd = vector_rows()
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int").repartition(5)
    got = {r["vec_id"]: r for r in cluster_vectors(table, k=5, rounds=4).collect()}
    x, ids = np.array([[math.floor(1024 * v) for v in vector] for _, vector, _ in rows]), [i for i, *_ in rows]
    centroids = x[np.argsort([hashlib.sha256(f"3:{i}".encode()).hexdigest() for i in ids])[:5]]
    for last in (False, False, False, False, True):
        away = ((x[:, None] - centroids) ** 2).sum(axis=2)
        number = away.argmin(axis=1)
        if not last:
            centroids = np.array([x[number == c].sum(axis=0) // (number == c).sum() if (number == c).any() else centroids[c] for c in range(5)])
    assert {i: (r["cluster"], r["distance"]) for i, r in got.items()} == {i: (c, a[c]) for i, c, a in zip(ids, number, away)}
    for r in got.values():
        assert r["cluster_inertia"] == away.min(axis=1)[number == r["cluster"]].sum() and r["inertia"] == away.min(axis=1).sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_hard_negatives_match_brute_force(spark):
    rows, odd = vector_rows(width=6, step=2)
    table = [*rows, *odd[:3], (900, rows[0][1], None), rows[0], rows[0]]
    vectors = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int").repartition(5)
    got = hard_negatives(vectors, F.col("vec_id") % 10 == 0, F.col("label"), positives=3, k=4)
    x, want = {i: ([math.floor(256 * v) for v in vector], label) for i, vector, label in rows}, set()
    for a in range(0, 420, 10):
        order = sorted((-sum(p * q for p, q in zip(x[a][0], v)), i) for i, (v, _) in x.items() if i != a)
        for score, positive in [o for o in order if x[o[1]][1] == x[a][1]][:3]:
            inside = [o for o in order if x[o[1]][1] != x[a][1] and 30 * -score <= 100 * -o[0] <= 90 * -score]
            want |= {(a, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(inside[:4], 1)}
    assert want and {tuple(r) for r in got.collect()} == want


def test_quality(spark):
    rng = random.Random(6)
    # Made-up texts: every third one stutters or shouts, and is labelled as bad.
    spoil = [lambda words: [w for w in words for _ in range(4)], lambda words: [w.upper() + "!!" for w in words]]
    texts = [rng.choices(ENGLISH, k=rng.randint(8, 80)) for _ in range(900)]
    rows = [(i, " ".join(rng.choice(spoil)(t) if i % 3 == 0 else t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, None), (1000, ""), (1, rows[1][1])], "doc_id long, text string")
    # Labels of the held-out part are wrong here: they must not be learned from.
    held = {i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 == 0}
    labels = spark.createDataFrame([(i, int(i % 3 > 0) ^ (i in held)) for i, _ in rows], "doc_id long, quality int")
    got = quality_scores(docs, labels).collect()
    assert len(got) == 903 and all(0 <= r["score"] <= 1 for r in got)
    known = [r for r in got if r["doc_id"] is not None and r["doc_id"] < 900]
    assert {r["doc_id"] for r in known if r["held_out"]} == held
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in known if r["held_out"]) > 0.97 * len(held)


def test_languages(docs, rows):
    got = {r["doc_id"]: r for r in detect_languages(docs).collect()}
    for i, text, lang, *_ in rows:
        assert got[i]["lang_pred"] == (lang if text and re.search("[a-z]", text) else "und")


def test_one_common_language_keeps_its_share_of_examples(spark):
    rows = [(i, "some text", "en" if i % 10 else "de") for i in range(2000)] + [(None, "text", "en"), (5000, None, "de")]
    drawn = training_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 300)
    assert {r["lang"]: r["count"] for r in drawn.groupBy("lang").count().collect()} == {"en": 150, "de": 150}


def test_pipeline_keeps_one_document_per_text(spark, tmp_path):
    # Made-up documents: three copies, a near copy, texts without a language, and one without an id.
    rng = random.Random(3)
    texts = [" ".join(rng.choices(ENGLISH, k=40)) for _ in range(60)]
    rows = list(enumerate(texts)) + [(100, texts[0]), (101, "  ".join(texts[0].split(" "))), (102, texts[1].upper())]
    rows += [(103, None), (104, ""), (105, "12 34"), (None, "99"), (None, " ".join(rng.choices(GERMAN, k=30)))]
    table = [(i, text, "en", f"s{at % 2}", "clash") for at, (i, text) in enumerate(rows)]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "score"]
    assert sorted((r["doc_id"] for r in docs.collect()), key=lambda i: (i is None, i)) == [*range(60), None]
    plan = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert plan and {r["doc_id"] for r in plan} <= {*range(60), None}


def test_pipeline_keeps_texts_without_known_languages(spark, tmp_path):
    rows = [(1, "some text", None), (2, "more text", None), (3, None, None), (4, "12 34", None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, str(tmp_path)).collect()} == {1, 2}


def test_language_model_counts(docs, rows):
    got = {r["doc_id"]: r for r in score_texts(docs).collect()}
    counts = Counter(w for i, text, *_ in rows if not got[i]["held_out"] for w in [*words(text), b"\n"])
    n, v = sum(counts.values()), len(counts)
    for i, text, *_ in rows:
        tokens = [*words(text), b"\n"]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert got[i]["base_score"] == pytest.approx(base)


def test_toxicity(spark):
    rng = random.Random(4)
    # Made-up texts: an invented insult and its derived forms mark the toxic ones.
    rows = [(i, " ".join(rng.choices(ENGLISH, k=30) + ([f"zorgl{rng.choice(['ed', 'ing', 'y'])}"] * 2 if i % 4 == 0 else []))) for i in range(300)]
    docs = spark.createDataFrame([*rows, (300, None), (301, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    for r in toxicity_scores(docs, labels).collect():
        assert (r["score"] > 0.7) == (r["doc_id"] % 4 == 0 and r["doc_id"] < 300)


def test_language_model_after_a_shuffle(spark, docs, rows):
    # One row twice, and a numbering by partition that changes whenever rows are read again.
    mixed = docs.union(docs.where("doc_id = 3")).repartition(7).dropDuplicates(["text", "source"]).repartition(3)
    texts = {i: text for i, text, *_ in rows}
    kept = mixed.select("doc_id").collect()
    got = score_texts(mixed).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r["doc_id"] for r in kept)
    assert all(r["n_tokens"] == len(words(texts[r["doc_id"]])) + 1 for r in got)
    twice = score_texts(docs.union(docs)).groupBy("doc_id").count().collect()
    assert {r["count"] for r in twice} == {2} and len(twice) == len(rows)


def test_a_filter_too_large_to_send_is_an_error(docs):
    with pytest.raises(ValueError, match="more than the 10 that may be sent"):
        score_texts(docs, filter_bytes=10)


def test_toxic_phrases_of_harmless_words(spark):
    rng = random.Random(8)
    # Made-up texts: an invented insult, "under foxes", whose words are harmless elsewhere.
    def text(toxic):
        parts = [rng.choice(ENGLISH) for _ in range(30)]
        for at in rng.sample(range(30), 3):
            parts[at] = "under foxes" if toxic else rng.choice(["under the", "foxes run", "foxes sleep"])
        return " ".join(parts)
    rows = [(i, text(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id long, toxic int")
    held = [r for r in toxicity_scores(docs, labels).collect() if r["held_out"]]
    assert sum((r["score"] > 0.5) == (r["doc_id"] % 4 == 0) for r in held) > 0.95 * len(held)


def test_main_text_in_forms():
    story = "<h1>Title</h1><p>A long paragraph of text and more of it here.</p>"
    mail = "<form><p>Subscribe to our letter</p><label>Mail</label><input><button>Go</button></form>"
    for inner in (f"<article>{story}</article>", f"<div>{story}</div>"):
        for page in (f"<form id=page><div>{inner}</div><label>Find</label><input></form>", f"<div>{inner}{mail}</div>"):
            assert main_text(f"<body>{page}</body>") == "Title\nA long paragraph of text and more of it here."


def test_main_text_of_deeply_nested_elements():
    deep = 100_000
    assert main_text("<body>" + "<div>" * deep + "<p>Some text</p>" + "</div>" * deep) == "Some text"


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    grades = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    for result in (
        exact_duplicates(empty), mix_sources(empty), simhash.near_duplicates(empty), pack_documents(empty), score_texts(empty),
        detect_languages(empty), toxicity_scores(empty, labels), top_matches(vectors, F.col("vec_id") % 2 == 0),
        quality_scores(empty, grades), cluster_vectors(vectors), hard_negatives(vectors, F.col("vec_id") % 2 == 0, F.col("label")),
    ):
        assert result.count() == 0
