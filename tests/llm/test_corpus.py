"""The corpus operators against brute force, exact round trips and held-out texts, on rows made up here."""

import functools
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from panelspark.llm import decontamination, language, licenses, near_duplicates, packing, quality, suffix_tree, token_shards, tokens, url_lists
from panelspark.llm.jobs import tokenizer_file
from panelspark.llm.text_arrays import text_chunks
from panelspark.sources.tables import new_work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no vocabulary files")


def sentence(rng: random.Random, words: str, n: int) -> str:
    return " ".join(rng.choice(words.split()) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def texts() -> list:
    """Made-up texts: plain ones, exact and near copies, and odd ones."""
    rng = random.Random(5)
    made = [None, "", " \n\t", "one", "One two", "a b c", "x" * 70_000, "tab\tand\xa0blank   wide\n\nlines ", "<|endoftext|> it's 3.5 km"]
    for _ in range(30):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([6, 30, 120]))]
        made.append(" ".join(base))
        for edits in (0, 1, 2, 5):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.randrange(4000)}"
            made.append(" ".join(copy))
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "s", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(4)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


@pytest.mark.parametrize(("k", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, texts, k, percent):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[i : i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    parent, links = list(range(len(sets))), Counter()
    for i, j in itertools.combinations(range(len(sets)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            links[i] += 1
            links[j] += 1
            a, b = parent[i], parent[j]
            parent = [min(a, b) if p in (a, b) else p for p in parent]
    found = {r["doc_id"]: r for r in near_duplicates.similar_documents(docs, k, percent).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["n_links"]) for i, r in found.items()} == {i: (len(s), parent[i], links[i]) for i, s in enumerate(sets)}


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = sorted(near_duplicates.similar_documents(docs).collect())
    monkeypatch.setattr(near_duplicates, "SETS_AT_ONCE", 2)
    assert sorted(near_duplicates.similar_documents(docs).collect()) == whole


def test_packed_shingles_keep_their_leading_bytes():
    shingles = np.random.default_rng(1).integers(0, 2**64, 100, np.uint64)
    assert (near_duplicates.unpacked(near_duplicates.packed(shingles)) == shingles >> np.uint64(24) << np.uint64(24)).all()
    assert not len(near_duplicates.unpacked(near_duplicates.packed(shingles[:0])))


def test_sets_are_linked_alike_in_any_number_of_steps(monkeypatch):
    rng = np.random.default_rng(6)
    base = rng.integers(0, 2**64, 300, np.uint64)
    sets = [np.unique(np.concatenate((base[rng.random(300) < 0.95], rng.integers(0, 2**64, 5, np.uint64)))) for _ in range(20)]
    want = np.array([[a is not b and 100 * len(np.intersect1d(a, b)) >= 88 * len(np.union1d(a, b)) for b in sets] for a in sets])
    assert 0 < want.sum() < 380
    for at_once in (10**6, 700):
        monkeypatch.setattr(near_duplicates, "SHINGLES_AT_ONCE", at_once)
        assert (near_duplicates.linked_sets(sets, 88) == want).all()
        apart = near_duplicates.linked_sets(sets, 88, split=8)
        assert (apart[:8, 8:] == want[:8, 8:]).all() and not apart[:8, :8].any() and (apart == apart.T).all()


def test_similar_sets_share_a_run():
    rng = np.random.default_rng(3)
    for n in (6, 9, 40, 300):
        for _ in range(50):
            a = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
            b = a[int(len(a) * 0.15) :]  # the smaller set lies in the larger: similarity 0.85 or a little more
            for share in (0, 0.3, 0.8, 1):  # of the shingles, by their last bits, are common
                one, other = (near_duplicates.run_keys(s, 85, s % np.uint64(1000) < share * 1000).tolist() for s in (a, b))
                assert set(one) & set(other)


def test_similar_large_sets_share_as_many_runs_as_stated():
    rng = np.random.default_rng(5)
    for n in (700, 4000):
        a = np.unique(rng.integers(0, 2**64, n, dtype=np.uint64))
        b = a[rng.random(n) < 0.9]
        for share in (0, 0.3, 1):
            one, other = (near_duplicates.runs_by_class(s, 80, s % np.uint64(1000) < share * 1000) for s in (a, b))
            other = {least: set(keys.tolist()) for keys, least in other}
            assert any(len(set(keys.tolist()) & other.get(least, set())) >= least > 8 for keys, least in one)


def test_unrelated_long_documents_are_no_candidates(spark, monkeypatch):
    rng = random.Random(8)
    passages = [" ".join(f"p{i}x{j}" for j in range(25)) for i in range(60)]  # each in some documents, and chained through them
    texts = [" ".join([*(f"w{rng.randrange(10**6)}" for _ in range(1500)), *rng.sample(passages, 3)]) for _ in range(120)]
    texts.append(texts[0] + " and a few more words")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compared = []
    verified = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda docs, candidates, *a: compared.append(candidates.count()) or verified(docs, candidates, *a))
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.similar_documents(docs, 5, 80).collect()}
    assert compared == [2] and found == {i: i % 120 for i in range(121)}


def test_shared_passage_makes_no_candidates(spark):
    rng = random.Random(4)
    passage = " ".join(f"p{i}" for i in range(30))
    rows = [(i, f"{passage} " + " ".join(f"w{rng.randrange(10**6)}" for _ in range(150))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert 27 <= len(near_duplicates.common_classes(docs, 4)) < 100
    assert {(r["component_id"] == r["doc_id"], r["n_links"]) for r in near_duplicates.similar_documents(docs).collect()} == {(True, 0)}


@needs_tokenizers
def test_packed_pieces_rebuild_every_document(docs, texts):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, end_id=2, capacity=64).collect()
    ids = {}
    for r in sorted(pieces, key=lambda r: r["start"]):
        ids.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    assert ids == {i: [*library.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    for _, own in itertools.groupby(sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])), lambda r: r["sequence_id"]):
        at = 0
        for r in own:
            assert r["offset"] == at
            at += len(r["ids"]) // 4
        assert at <= 64


@needs_tokenizers
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_ids_equal_the_library(monkeypatch, name):
    monkeypatch.setattr(tokens, "SLOT_BITS", 6)  # pieces replace each other all the time
    monkeypatch.setattr(tokens, "MAX_IDS", 2_000)
    rng = random.Random(8)
    signs = ["'", "'s", "'t", "''", "a", "B", "é", "É", "×", "“", "’", " ", "  ", "\n", "\t", "1", "23", "½", ".", ",", "-", "中", "\u0301", "\0", "S", "İ", "ÿ", "<|endoftext|>", "\r\n"]
    texts = ["".join(rng.choice([*signs, "\xa0"] if rng.random() < 0.02 else signs) for _ in range(rng.randrange(25))) for _ in range(4000)]
    own, library = tokens.PieceEncoder(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name))
    library.encode_special_tokens = True
    found = []
    for chunk in text_chunks(pa.array(texts), 5_000):
        ids, sizes = own.encode(chunk)
        found += np.split(ids, np.cumsum(sizes)[:-1])
    assert [x.tolist() for x in found] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_differencing_balances():
    sizes = np.random.default_rng(1).integers(1, 1000, 400)
    sums = np.bincount(packing.differencing(sizes, 20), sizes)
    assert sums.sum() == sizes.sum() and sums.max() - sums.min() < 100


@needs_tokenizers
def test_shards_round_trip(spark, docs, texts, no_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    for vocabulary in (50_257, 100_000):  # 16 and 17 bits
        to = new_work_dir(spark, "test-shards")
        token_shards.write_shards(docs, to, path, end_id=0, vocabulary=vocabulary)
        start = 0
        for r in sorted(token_shards.read_shards(spark, to).collect()):
            want = np.array([*library.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, 0], "<u4")
            assert (r["start"], r["n_tokens"], r["ids"]) == (start, len(want), want.tobytes())
            start += len(want)
    to = new_work_dir(spark, "test-shards")
    token_shards.write_shards(no_docs, to, path, end_id=0, vocabulary=50_257)
    assert token_shards.read_shards(spark, to).count() == 0


def test_bits_unpack_from_anywhere():
    ids = np.random.default_rng(2).integers(0, 1 << 17, 1000).astype(np.uint32)
    assert (token_shards.unpack_bits(token_shards.pack_bits(ids, 17), 17, 333, 700) == ids[333:700]).all()


def test_languages_of_held_out_texts(spark, no_docs):
    rng = random.Random(1)
    words = {"en": "the of and house water river thing where", "de": "der und nicht haus wasser schön straße doch", "fr": "le et maison été où rivière garçon leur"}
    rows = [(i, sentence(rng, words[lang], 12), lang, "s", 0) for i, lang in enumerate(sorted(words) * 20)]
    known = language.learn_profiles(spark.createDataFrame(rows[:30], DOCUMENTS))
    odd = [(100, None, None, None, None), (101, "12 + 3", "en", "s", 0), (102, "ß", "de", "s", 0)]
    found = {r["doc_id"]: r for r in language.identify_language(spark.createDataFrame(rows[30:] + odd, DOCUMENTS).withColumn("lang_pred", F.lit(1)), known).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _, _ in rows[30:])
    assert [found[i]["lang_pred"] for i in (100, 101, 102)] == ["und", "und", "de"]
    assert language.learn_profiles(no_docs) == {} and language.identify_language(no_docs, {}).count() == 0


def test_text_measures_equal_plain_counting(docs, texts):
    for r in quality.measured(docs).collect():
        t = texts[r["doc_id"]] or ""
        w = WORD.findall(t)
        windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {j for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        m = r["text_measures"]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"]) == (len(w), sum(map(len, w)), len(repeated))


def test_rules_outvote_each_other():
    good, bad, lone = (1,) * 7, (-1, -1, 1, 1, 1, 1, -1), (1, 1, 1, -1, 1, 1, 1)
    model = quality.VoteModel({good: 900, bad: 90, lone: 10})
    assert model.log_odds(good) > 3 and model.log_odds(bad) < -3 and model.log_odds(lone) > 0
    assert quality.VoteModel({}).log_odds(good) > 0


def test_leaks_with_consistent_changes(spark, no_docs):
    item = "A train from Paris carries 120 people and 35 kg of mail to Rome before 120 more get on near Paris station"
    other = item.replace("Paris", "Lyon").replace("120", "80")
    rows = [(1, f"First words. {item} Last.", "en", "s", 0), (2, other, "en", "s", 0), (3, other.replace("80 more", "81 more"), "en", "s", 0), (4, None, "en", "s", 0), (5, "", "en", "s", 0)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(rows, DOCUMENTS), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["verbatim"]) for r in found) == [(1, 7, True), (2, 7, False)]
    assert decontamination.contaminated(no_docs, benchmark).count() == 0


def test_leaks_in_capitals(spark):
    item = "A train from Paris carries 120 people and 35 kg of mail to Rome before 120 more get on near Paris station"
    rows = [(1, f"Before it. {item.upper()}. After it."), (2, f"Before it. {item.title()}. After it."), (3, item.upper().replace("120", "80"))]
    for text in (item, item.upper()):
        found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, text)], "item_id long, text string"))
        assert sorted((r["doc_id"], r["start"], r["verbatim"]) for r in found.collect()) == [(1, 2, True), (2, 2, True), (3, 0, False)]


def test_leaks_with_words_added_or_removed(spark):
    item = "A train from Paris carries 120 people and 35 kg of mail to the coast before some more of them get on near the old Paris station by the river"
    texts = [item.replace("to the coast", "quickly to the coast"), item.replace("mail to the coast", "mail to coast"), item.replace("Paris", "New York"), item.replace("Paris", "New York", 1).replace("Paris", "Rome")]
    docs = spark.createDataFrame([(i, f"Before it. {t}. After it.") for i, t in enumerate(texts)], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["verbatim"]) for r in found) == [(0, True), (1, True), (2, False)]


def test_leaks_with_changed_prices_and_without_ids(spark):
    item = "A baker sells bread for $12 and cakes for $30 while the grocer asks $45 for cheese, $7 for milk and €9 for honey from the valley"
    changed = item.replace("12", "14").replace("30", "28").replace("45", "51").replace("$7", "$6").replace("€9", "€8")
    rows = [(None, f"First of all. {item}."), (1, changed), (2, "A baker sells bread and cakes while the grocer sells milk and honey from the valley")]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r["doc_id"], r["start"], r["verbatim"]) for r in found.collect()} == {(None, 3, True), (1, 0, False)}


@pytest.mark.parametrize("frequent", [0.0, 0.004, 2.0])
def test_suffix_tree_equals_brute_force(spark, no_docs, frequent):
    rng = random.Random(3)
    follows = {w: [f"w{rng.randrange(40)}" for _ in range(3)] for w in (f"w{i}" for i in range(40))}
    texts = [None, "", "unseen Words", "W1 w1"]  # made up: each word has three usual followers
    for _ in range(200):
        words = ["w0"]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]) if rng.random() < 0.9 else f"w{rng.randrange(40)}")
        texts.append(" ".join(words))
    tokens = [["END", *WORD.findall((t or "").lower()), "END"] for t in texts]
    is_learned = [zlib.crc32(str(i).encode()) % 5 != 1 for i in range(len(texts))]
    count, followers = Counter(), {}
    for i, words in enumerate(tokens):
        for at in range(1, len(words)) if is_learned[i] else ():
            count[words[at]] += 1
            for n in range(1, min(at, suffix_tree.LONGEST) + 1):
                followers.setdefault(tuple(words[at - n : at]), Counter())[words[at]] += 1
    total, weight = sum(count.values()), suffix_tree.SMOOTHING

    @functools.cache
    def probability(context: tuple, word: str) -> float:
        if not context:
            return (count[word] + 0.5) / (total + 0.5 * (len(count) + 1))
        after, shorter = followers.get(context, Counter()), context[1:]
        smoothed = {w: (n + weight * probability(shorter, w)) / (after.total() + weight) for w, n in after.items()}
        gain = sum(n * math.log(smoothed[w] / probability(shorter, w)) for w, n in after.items())
        if gain < suffix_tree.MIN_GAIN:
            return probability(shorter, word)
        return smoothed.get(word, weight * probability(shorter, word) / (after.total() + weight))

    def longest(before: list) -> tuple:
        n = 1
        while n < min(len(before), suffix_tree.LONGEST) and followers.get(tuple(before[-n:]), Counter()).total() >= max(frequent * total, 1):
            n += 1
        return tuple(before[-n:])

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    learned = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    tree = suffix_tree.learn(docs.where(learned), frequent)
    assert (tree.n_tokens, tree.n_distinct) == (total, len(count))
    found = suffix_tree.score(docs, tree, learned).collect()
    assert len(found) == len(texts)
    for r in found:
        own = tokens[r["doc_id"]]
        assert (r["learned"], r["n_tokens"], r["n_known"]) == (is_learned[r["doc_id"]], len(own) - 1, sum(count[w] > 0 for w in own[1:]))
        assert r["base_score"] == pytest.approx(sum(math.log10(probability((), w)) for w in own[1:]))
        assert r["score"] == pytest.approx(sum(math.log10(probability(longest(own[:at]), own[at])) for at in range(1, len(own))), rel=1e-3)
    held_out = [r for r in found if not r["learned"]]
    assert sum(r["score"] for r in held_out) > 0.7 * sum(r["base_score"] for r in held_out)
    assert suffix_tree.score(no_docs, suffix_tree.learn(no_docs), learned).count() == 0


def test_contexts_are_learned_in_little_memory():
    rng, n = np.random.default_rng(3), 1_000_000
    key, symbol = np.sort(rng.integers(0, n // 20, n)).astype(np.int32), rng.integers(0, 9, n).astype(np.int32)
    log_p, learned = np.full(n, -3, np.float16), np.ones(n, np.uint16)
    tracemalloc.start()
    gain = suffix_tree.learned_gain(key, symbol, log_p, learned)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 * n  # bytes
    assert (gain != 0).any()


def test_patience_alignment_finds_edited_notices(spark):
    assert licenses.patience("a b c d e".split(), "x a c b d e".split()) in ([(0, 1), (1, 3), (3, 4), (4, 5)], [(0, 1), (2, 2), (3, 4), (4, 5)])
    rows = [(1, "Intro. Licensed under the\n  Apache License, version 2.0. More."), (2, "Released yesterday under the MIT License."), (3, "The license of the apache."), (4, None), (5, "")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, "Apache-2.0"), (2, "MIT")]


def test_short_notices_lack_a_word_or_stand_alone(spark):
    far = "It was released long ago. " + "Other words follow here. " * 20
    rows = [(1, f"{far}It is available under the MIT License."), (2, "Some text.\nAll rights reserved.\nMore text."), (3, f"{far}All is well.")]
    found = licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"], r["coverage"]) for r in found) == [(1, "MIT", 0.8), (2, "LicenseRef-All-Rights-Reserved", 1.0)]


def test_licenses_are_told_apart(spark):
    gnu = "it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    bsd_2, bsd_3 = (dict(licenses.PASSAGES)[f"BSD-{n}-Clause"] for n in (2, 3))
    notices = {
        "Released under the BSD License.": [], "Licensed under CC BY 4.0.": ["CC-BY-4.0"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"], "Licensed under CC BY NC 4.0.": [],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"], "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"], "Licensed under the GNU General Public License.": [],
        "Licensed under the Mozilla Public License, Version 2.0.": ["MPL-2.0"], "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"], "Licensed under the Apache License, Version 3.0.": [],
        "This text is licensed under a Creative Commons Attribution-ShareAlike 3.0 International License.": ["CC-BY-SA-3.0"],
        "Distributed under the MIT License. All rights reserved.": ["MIT", "LicenseRef-All-Rights-Reserved"],
        f"You can change {gnu.format('', 2)}": ["GPL-2.0"], f"You can change {gnu.format('Lesser ', 3)}": ["LGPL-3.0"],
        bsd_2: ["BSD-2-Clause"], bsd_3.replace("copyright holder", "Example Institute"): ["BSD-3-Clause"], bsd_3[:140]: [],
        dict(licenses.PASSAGES)["MIT"].replace("Software", "Program"): ["MIT"],
    }
    rows = [(i, f"Some words come first.\n{text}\nThen others follow.") for i, text in enumerate(notices)]
    found = {}
    for r in licenses.license_notices(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("first_char").collect():
        found.setdefault(r["doc_id"], []).append(r["license"])
    assert {text: found.get(i, []) for i, text in enumerate(notices)} == notices
    assert licenses.license_notices(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_urls_are_judged_at_fetch_time(spark):
    changes = [("bad.example", 10, True), ("bad.example", 20, False), ("bad.example", 30, True), ("ok.example/Spam/", 10, True), (None, 1, True)]
    captures = [("http://www.bad.example/x", 9), ("http://bad.example/", 10), ("http://bad.example/", 20), ("https://bad.example:80?q", 31), ("http://ok.example/spam/page?x=1", 15), ("http://ok.example/other", 15), ("http://notbad.example", 15), (None, 15), ("http://bad.example/", None)]
    moment = F.timestamp_seconds("at")
    changes = spark.createDataFrame(changes, "entry string, at long, listed boolean").select("entry", moment.alias("changed_at"), "listed")
    captures = spark.createDataFrame([(i, *c) for i, c in enumerate(captures)], "n int, url string, at long").withColumn("fetched_at", moment)
    found = [r["blocked"] for r in url_lists.judged(captures, changes).orderBy("n").collect()]
    assert found == [False, True, False, True, True, False, False, False, False]
    twice = captures.union(captures).withColumn("best", F.lit(1)).withColumn("entry", F.lit(2))
    again = url_lists.judged(twice, changes)
    assert again.columns == [*twice.columns, "blocked", "matched_entry"]
    assert [r["blocked"] for r in again.orderBy("n").collect()] == [x for x in found for _ in range(2)]
    assert url_lists.judged(captures.limit(0), changes).count() == 0


@needs_tokenizers
def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    rng = random.Random(9)
    words = "the of and house water river thing where stone light about under winter summer green"
    item = sentence(rng, words, 30)
    clean = [sentence(rng, words + f" k{i} l{i} m{i}", 80) for i in range(12)]
    texts = [*clean, clean[0], None, "", "too short", f"{sentence(rng, words, 60)} {item}", "### 12 $$ " * 60]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[3]], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in packed if r["start"] == 0) == list(range(12))


def test_pipeline_treats_missing_ids_and_own_columns(spark, tmp_path, no_docs):
    rng = random.Random(4)
    words = "the of and house water river thing where stone light about under winter summer green"
    item, text, other = sentence(rng, words, 30), sentence(rng, words, 90), sentence(rng, words, 90)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, text, 1, 2), (None, text, 1, 2), (1, text, 1, 2), (None, other, 3, 4), (None, f"{other[:200]} {item}", 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang_pred int, own int").withColumn("lang", F.lit("en"))
    left = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert left.columns == docs.columns and sorted(r["own"] for r in left.collect()) == [2, 4, 6]
    assert sorted(r["own"] for r in corpus_pipeline.remove_benchmark_leaks(spark, left, str(tmp_path)).collect()) == [2, 4]
    known = corpus_pipeline.identify_language(spark, docs, str(tmp_path))
    assert sorted(known.collect(), key=str) == sorted(docs.collect(), key=str)
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, no_docs, str(tmp_path)).collect() == []
