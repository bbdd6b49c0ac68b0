"""Text operators against brute-force versions, exact round trips and held-out accuracy.

All texts, credentials and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crewlens.llm import decontaminate, html_text, jobs, language_id, ngram_join, packing, toxicity, warc
from crewlens.llm.decontaminate import align, find_leaks
from crewlens.llm.kd_sharding import shard_documents
from crewlens.llm.ngram_join import common_counts, least_matches, ngram_jaccard_join, signatures, survivors
from crewlens.llm.quality_rules import adaptive_quality
from crewlens.llm.secret_scan import find_secrets, redacted, scan_secrets
from crewlens.llm.vocabulary import rank_encoding

if "TOKENIZER_DIR" not in os.environ:
    pytest.skip("TOKENIZER_DIR is not set", allow_module_level=True)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": "the and ing er ation th wh ou ly".split(), "es": "ción que ado ñe los mente ar ía ez".split()}


def prose(seed: int, words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Prose with copies, near copies, and odd rows: nulls, blanks, a very long text, repeated rows."""
    out = [(k, prose(k, 60 + k % 40, "es" if k % 3 == 0 else "en"), "es" if k % 3 == 0 else "en", f"s{k % 2}", 1)
           for k in range(120)]
    words = prose(1000, 150).split()
    for k in range(12):
        changed = list(words)
        changed[10 * k] = f"new{k}"
        out.append((200 + k, " ".join(changed), "en", None, None))
    out += [(300, out[5][1], None, "s0", 1), (301, out[5][1] + "\n", "en", "s0", 1), out[7], out[7]]
    out += [(400, None, "en", "s1", 0), (401, "", "en", "s1", 0), (402, " \n\t ", None, None, 3), (403, "two words", "en", "s0", 9),
            (None, prose(77, 50), "en", "s0", 1), (None, None, None, None, None), (404, prose(5, 20_000), "en", "s1", 1),
            (405, "12345 67 !?", "en", "s1", 1), (406, "don't  stop 🙂 …  ünï 中文 字\n\n x <|endoftext|>", "en", "s1", 1)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_packing_round_trip(docs, rows):
    from tokenizers import Tokenizer

    path = jobs.vocabulary_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack_sequences(docs, path).toPandas()
    found = Counter()
    for (_, _), group in pieces.assign(d=pieces.doc_id.fillna(-1)).groupby(["d", "doc_tokens"]):
        # Repeated rows give equal pieces, so compare each start once and its number of times.
        for start, same in group.groupby("start"):
            for ids in same.ids:
                found[(group.d.iloc[0], start, bytes(ids))] += 1
    total = Counter()
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        total.update(ids)
    assert Counter(np.frombuffer(b"".join(map(bytes, pieces.ids)), np.uint32).tolist()) == total
    whole = pieces[pieces.doc_id == 406].sort_values("start")
    expected = [*tokenizer.encode(rows[-1][1], add_special_tokens=False).ids, 0]
    assert np.frombuffer(b"".join(map(bytes, whole.ids)), np.uint32).tolist() == expected
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (sequence.offset + sequence.length).tolist()
        assert sequence.offset.tolist() == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and (ends[-1] & (ends[-1] - 1)) == 0


def test_closest_fill_matches_brute_force():
    rng = random.Random(3)
    for _ in range(60):
        counts = Counter(rng.randint(3, 40) for _ in range(7))
        items, longest = list(counts.elements()), max(counts)
        rest = list((counts - Counter([longest])).elements())
        best = max(longest + sum(c) for n in range(len(items)) for c in combinations(rest, n) if longest + sum(c) <= 70)
        taken = packing.closest_fill(dict(counts), 70)
        assert sum(n * c for n, c in taken.items()) == best
        assert all(counts[n] >= c for n, c in taken.items())


def test_ngram_join_matches_brute_force(spark, docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(words[k:k + 5]) for k in range(max(len(words) - 4, 1))} if words else set())
    links, root = Counter(), list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            root = [root[a] if r == root[b] else r for r in root]
    ids = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None)
           for r in set(root)}
    expected = Counter((rows[k][0], ids[root[k]], links[k]) for k in range(len(rows)))
    found = ngram_jaccard_join(spark, docs.withColumn("node", F.lit(1)))
    assert Counter(map(tuple, found.select("doc_id", "class_id", "n_links").collect())) == expected


def test_posterior_bounds_keep_similar_pairs():
    needed = least_matches(0.8, 1e-5)
    assert needed == sorted(needed) and all(n < 0.8 * 16 * (k + 1) for k, n in enumerate(needed))


def test_chain_of_similar_texts_is_not_compared_pair_by_pair():
    """Neighbours along a text that changes step by step are compared by their n-grams, distant ones are not."""
    words = prose(11, 3000).split()
    texts = [" ".join(words[20 * k:20 * k + 400]) for k in range(130)]  # neighbours share 9 in 10 n-grams
    batch = next(signatures("text", 5)(iter([pa.record_batch({"text": texts})])))
    values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(len(texts), -1)
    pairs = np.triu_indices(len(texts), 1)
    left, right = survivors(values, *pairs, least_matches(0.8, 1e-5))
    assert set(zip(range(129), range(1, 130))) <= set(zip(left.tolist(), right.tolist()))
    assert len(left) < 0.1 * len(pairs[0])


@pytest.mark.parametrize("lookups", [1, 50, 1 << 22])
def test_common_counts_match_sets(monkeypatch, lookups):
    monkeypatch.setattr(ngram_join, "LOOKUPS", lookups)
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 60, rng.integers(1, 40))).astype(np.uint64) for _ in range(30)]
    left, right = (x[rng.permutation(435)[:200]] for x in np.triu_indices(30, 1))
    left = np.sort(left)
    assert common_counts(sets, left, right).tolist() == [len(np.intersect1d(sets[a], sets[b])) for a, b in zip(left, right)]
    assert common_counts(sets, left[:0], right[:0]).size == 0


PAGE = """<!DOCTYPE html><html><head><title>Top</title><script>var a = "</p><article>";</script></head><body>
<nav><a href="/">Home</a> <a href="/x">More</a></nav><div class="cookie-notice">We use cookies on this site, as all do.</div>
<article><h1>A&nbsp;title</h1><p>First <b>bold</b>
 words &amp; more.<p>Second block<br>goes on.</p><aside>Read this too</aside><p>Third 1 < 2.</p></article>
<section class="comments"><p>I like this text a lot, really.</p></section><footer>&copy; nobody</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "<p>Just text"),
                                   (5, "u", "<a 'broken"), (5, "u", PAGE)], "page_id long, url string, html string")
    found = Counter(map(tuple, html_text.extract_main_text(pages.withColumn("text", F.lit(1)))
                        .select("page_id", "text").collect()))
    text = "A title\nFirst bold words & more.\nSecond block goes on.\nThird 1 < 2."
    assert found == Counter([(1, text), (2, ""), (3, ""), (4, "Just text"), (5, ""), (5, text)])
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_layout_names_do_not_hide_the_content():
    weights = html_text.learn_weights([PAGE])
    article = ('<article class="post"><header class="entry-header"><h1>The headline of this story</h1></header>'
               f"<p>{prose(1, 40)}</p></article>")
    text = f"The headline of this story\n{prose(1, 40)}"
    side = f'<div class="sidebar">{prose(2, 60)}</div>'
    for opening, closing in (('<div class="content-sidebar-wrap">', "</div>"), ('<div class="layout has-sidebar">', "</div>"),
                             ("<main><form>", "</form></main>")):
        assert html_text.main_text(f"<body>{opening}{article}{closing}</body>", weights) == text
    assert html_text.main_text(f"<body><div id='has-sidebar'>{article}{side}</div></body>", weights) == text
    assert html_text.main_text(f"<div class='has-sidebar'><p>{prose(1, 40)}</p></div>", weights) == prose(1, 40)


def test_short_parts_of_the_content_stay():
    weights = html_text.learn_weights([PAGE])
    items = "<ul>" + "".join(f"<li><i>{w}</i></li>" for w in "salt flour water".split()) + "</ul>"
    table = "<table>" + "<tr><td><b>1</b></td><td><i>2</i></td></tr>" * 60 + "</table>"
    inner = f"<h1>Bread</h1><div></div><p>{prose(1, 40)}</p>{table}<p>{prose(2, 30)}</p>{items}"
    text = "\n".join(["Bread", prose(1, 40), *["1 2"] * 60, prose(2, 30), "salt", "flour", "water"])
    menu = "<ul>" + "<li><a>Menu</a></li>" * 5 + "</ul>"
    for opening, closing in (("<article>", "</article>"), ("<main>", "</main>"), ("<div id='text'>", "</div>")):
        page = f"<body>{menu}{opening}{inner}{closing}{menu}</body>"
        assert html_text.main_text(page, weights) == text
    page = f"<div><p>{prose(1, 40)}</p>{items}<div class='share'>{items}</div></div>"
    assert html_text.main_text(page, weights) == "\n".join([prose(1, 40), "salt", "flour", "water"])


def test_quality_counts_match_brute_force(spark, docs, rows):
    def counts(text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7))
        covered = {k + i for k in range(len(words) - 7) if windows[tuple(words[k:k + 8])] > 1 for i in range(8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words))

    extra = [(500, prose(9, 12) + "\n" + prose(9, 12) + "\n" + prose(8, 30), "en", "s0", 1),
             (501, " ".join(w + "###" for w in prose(3, 60).split()), "en", "s0", 1)]
    table = docs.union(spark.createDataFrame(extra, SCHEMA))
    found = adaptive_quality(spark, table).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                   for r in found) == Counter((r[0], *counts(r[1])) for r in rows + extra)
    kept = {r.doc_id: r.kept for r in found}
    assert not kept[501] and all(kept[k] for k in range(120))
    assert adaptive_quality(spark, docs.limit(0)).count() == 0


def test_quality_bounds_of_small_groups(spark):
    """Made-up texts: a language with few blanks among many others, and a small table with one text full of signs."""
    many = [(k, prose(k, 60), "en", "s0", 1) for k in range(150)]
    long_words = [(200 + k, " ".join(prose(300 + 40 * k + i, 9 + i % 3).replace(" ", "") for i in range(30)), "th", "s0", 1)
                  for k in range(5)]
    kept = {r.doc_id: r.kept for r in adaptive_quality(spark, spark.createDataFrame(many + long_words, SCHEMA)).collect()}
    assert all(kept.values())
    signs = (500, " ".join(w + "###" for w in prose(3, 60).split()), "en", "s0", 1)
    kept = {r.doc_id: r.kept for r in adaptive_quality(spark, spark.createDataFrame([*many[:12], signs], SCHEMA)).collect()}
    assert kept == {**dict.fromkeys(range(12), True), 500: False}


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    texts = [(k, prose(k % 300, 30 + k % 50), "en", "hot" if k % 3 else f"s{k % 7}") for k in range(3000)]
    table = spark.createDataFrame([*texts, (None, None, None, None)], "doc_id long, text string, lang string, source string")
    found = shard_documents(spark, table.withColumn("slot", F.lit("x")), 7).toPandas()
    assert len(found) == 3001 and set(found["shard"]) == set(range(7))
    size = found.groupby("shard")["size"].sum()
    assert size.max() - size.min() < 0.02 * size.mean()
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert shard_documents(spark, table.limit(0), 7).count() == 0


def test_leaks_with_edits_are_found(spark):
    items = [(k, prose(5000 + k, 30)) for k in range(20)] + [(90, "too short"), (91, None)]
    edited = items[3][1].split()
    edited[8], edited[20] = "changed", "words"
    del edited[14]
    table = spark.createDataFrame(
        [(1, prose(1, 50) + " " + items[2][1].upper().replace(" ", "!! ") + " " + prose(2, 30)),
         (2, prose(3, 50) + "\n" + " ".join(edited)), (3, prose(4, 400)), (4, None), (5, ""), (None, items[4][1])],
        "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(spark, table, bench).collect()}
    assert set(found) == {(1, 2), (2, 3), (None, 4)}
    assert (found[1, 2].similarity, found[1, 2].start_word, found[1, 2].n_words) == (1.0, 50, 30)
    assert find_leaks(spark, table, bench.limit(0)).count() == 0
    score, end = align(np.array([9, 1, 2, 7, 3, 4, 9]), np.array([1, 2, 3, 4]))
    assert (score, end) == (3, 6)


def test_leaks_are_found_however_often_they_are_copied(spark):
    item = prose(6000, 40)
    edited = " ".join(f"changed{k}" if k % 10 == 5 else w for k, w in enumerate(item.split()))
    texts = [(k, f"{prose(6100 + k, 60)} {edited} {prose(6200 + k, 60)}") for k in range(12)] + [(50, item), (51, prose(9, 90))]
    found = find_leaks(spark, spark.createDataFrame(texts, "doc_id long, text string"),
                       spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.similarity for r in found} == {**dict.fromkeys(range(12), 0.8), 50: 1.0}


def test_common_phrases_tie_nothing_and_edited_copies_are_found(spark):
    phrase = "which of the following is right"
    items = [(k, f"{phrase} {prose(7000 + k, 30)}") for k in range(40)] + [(90, "Yes, quite so"), (91, "why?")]
    rng, texts = random.Random(3), [(1000, f"{prose(1, 30)} {phrase} {prose(2, 30)}"), (1001, "he said yes quite so then"),
                                    (1002, "yes, quite")]
    for k, text in items[:40]:
        for copy in range(5):
            words = [w if rng.random() > 0.12 else rng.choice(["changed", "", "two words"]) for w in text.split()]
            texts.append((10 * k + copy, f"{prose(k, 20)} {' '.join(words)} {prose(k + 50, 20)}"))
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark, docs, bench.unionAll(bench)).collect()}
    edited = {(doc, doc // 10) for doc, _ in texts if doc < 1000}
    assert len(found & edited) >= 0.97 * len(edited)
    assert found - edited == {(1001, 90)}
    words = bench.select(F.col("item_id").alias("item"), "text").mapInArrow(
        decontaminate._item_words, "item long, item_words binary, length long, grams array<long>")
    held = decontaminate.rare_seeds(words).groupBy("gram").count().agg(F.max("count")).first()[0]
    assert held <= decontaminate.RARE


def test_secrets(spark):
    key = "q7Xv9LzT2mKp4RwB8sNd3HfG"
    digest = hashlib.sha1(b"x").hexdigest()
    text = f'ß password = "hunter22" token:ab AKIA{"Z9" * 8} {digest} {key} readable-identifier-with-words-2'
    encode = rank_encoding(jobs.vocabulary_file("byte_bpe_50k.tiktoken")).encode_ordinary
    spans = find_secrets(text, encode)
    assert [(k, text[a:b]) for a, k, b in spans] == [
        (0, 'password = "hunter22'), (1, "AKIA" + "Z9" * 8), (2, digest), (3, key)]
    assert redacted(text, spans, "*") == 'ß *" token:ab * * * readable-identifier-with-words-2'
    table = spark.createDataFrame([(1, text, 5), (2, None, 5), (3, "", 5)], "doc_id long, text string, n_hex int")
    found = scan_secrets(table, jobs.vocabulary_file("byte_bpe_50k.tiktoken"), mask="*").orderBy("doc_id").collect()
    assert [r.n_hex for r in found] == [1, 0, 0] and [r.text for r in found][1:] == [None, ""]


def test_random_keys_behind_names_and_paths():
    encode = rank_encoding(jobs.vocabulary_file("byte_bpe_50k.tiktoken")).encode_ordinary
    first, second = "q7Xv9LzT2mKp4RwB8sNd3HfGy6Jc1VtZ", "Zk3Wm8/Qx5Tn+Lb2Vr7Hj4_Pd9Fs6Gy1Cq"  # made up for this test
    uuid = "3f2b8c1e-9a47-4d06-b5e8-71c0d2f9a6b3"
    for before, after in (("authorization_session=", ""), ("/account/settings/download/", "/overview/of/everything"),
                          (f"/account/{uuid}/settings/download/", "")):
        for key in (first, second):
            text = f"see {before}{key}{after} now"
            (start, _, end), = find_secrets(text, encode)
            assert key in text[start:end]
    text = f"/account/{first}{'/settings/download/overview' * 4}/{second}"
    assert redacted(text, find_secrets(text, encode), "*") == text.replace(first, "*").replace(second, "*")
    assert not find_secrets(f"/account/v1/{uuid}/settings/2024/01/15/readable-name-of-a-page-2", encode)


def test_warc_round_trip(spark, tmp_path):
    rng = random.Random(1)
    inner = b"".join(m for m in [warc.zlib.compress(b"WARC/1.1\r\nfake", wbits=31)])
    noise = "".join(chr(rng.randint(32, 1000)) for _ in range(3000))
    table = [(1, "u", noise), (2, "u", noise), (3, None, noise), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
             (7, "u", "\r\n\r\nWARC/1.1\r\n" + noise), (None, "u", "x")]
    pages = spark.createDataFrame(table, "page_id long, url string, html string").repartition(3)
    path = str(tmp_path / "warc")
    warc.write_warc(pages, path, "2025-01-01T00:00:00Z")
    found = {r.page and int(r.page): r for r in warc.read_warc(spark, path).collect()}
    assert len(found) == len(table)
    for page, _, html in table:
        payload = (html or "").encode()
        record = found[page]
        assert (record.payload_bytes, record.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (record.record_type, record.refers_to) == (("revisit", "3") if page in (1, 2) else ("response", None))
        assert record.payload == (b"" if page in (1, 2) else payload)
    # A payload stored as it is may hold a whole record; it is a candidate but not on the chain.
    stored = warc.zlib.compressobj(0, warc.zlib.DEFLATED, 31)
    outer = stored.compress(b"WARC/1.1\r\n\r\n" + inner) + stored.flush()
    places = list(warc.candidates(outer + outer + b"\0"))
    assert len(places) == 4
    chained = warc.on_chain(np.array([p[0] for p in places]), np.array([p[1] for p in places]))
    assert [p[0] for p, on in zip(places, chained) if on] == [0, len(outer)]
    (tmp_path / "foreign").mkdir()
    (tmp_path / "foreign" / "a.warc.gz").write_bytes(outer + outer)
    assert [r.offset for r in warc.read_warc(spark, str(tmp_path / "foreign")).collect()] == [0, len(outer)]
    warc.write_warc(pages.limit(0), str(tmp_path / "none"), "2025-01-01T00:00:00Z")
    assert warc.read_warc(spark, str(tmp_path / "none")).count() == 0


def test_language_of_held_out_texts(spark, docs):
    found = language_id.identify_language(docs, docs.where("doc_id % 4 != 2")).collect()
    tested = [r for r in found if r.doc_id is not None and r.doc_id < 120 and r.doc_id % 4 == 2]
    assert sum(r.lang_pred == r.lang for r in tested) >= 0.95 * len(tested)
    assert {r.doc_id for r in found if r.lang_pred == "und"} >= {400, 401, 402, 405}
    assert all(0 <= r.score <= 1 for r in found)
    assert {r.lang_pred for r in language_id.identify_language(docs, docs.limit(0)).collect()} == {"und"}


def test_toxicity_of_held_out_texts():
    def sample(first, count):
        texts = [prose(first + k, 80) + (" you foul gnarfblat " if k % 4 == 0 else " ") + prose(k, 20) for k in range(count)]
        return texts, [int(k % 4 == 0) for k in range(count)]

    model = toxicity.train(*sample(0, 200))
    texts, toxic = sample(7000, 100)
    assert np.array_equal(model.scores(texts) >= 0.3, np.array(toxic) == 1)
    assert (model.scores([None, ""]) < 0.5).all()
    assert toxicity.train([], []).scores(["a"])[0] < 1e-9


def test_pipeline_stages(spark, docs, tmp_path):
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, prose(8, 68))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept, left = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.staged(spark, stage(spark, kept, folder), name)
        assert kept.columns == docs.columns
        left[name] = Counter(r.doc_id for r in kept.select("doc_id").collect())
    assert not {400, 401, 402, 405} & left["language"].keys()
    assert left["near_duplicates"][7] == 1 and not {300, 301} & left["near_duplicates"].keys()
    assert 8 not in left["benchmark"] and left["benchmark"].keys() >= set(range(120)) - {8}
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_texts_stay_without_any_known_language(spark, docs, tmp_path):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.known_languages(spark, unlabelled, str(tmp_path))
    expected = docs.where(F.col("text").rlike(r"\p{L}"))
    assert (Counter(r.doc_id for r in kept.select("doc_id").collect())
            == Counter(r.doc_id for r in expected.select("doc_id").collect()))
    assert not {400, 401, 402, 405} & {r.doc_id for r in kept.select("doc_id").collect()}
