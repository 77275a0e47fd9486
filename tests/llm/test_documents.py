"""Corpus operators on odd and empty documents, against plain Python versions of what they compute."""

from __future__ import annotations

import gc
import hashlib
import os
import random
import re
import weakref
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimlens.llm import bpe, components, decontaminate, exact_dedup, hmm, jaccard, language_id, line_dedup, quality, toxicity
from claimlens.llm.common import stored, words
from claimlens.llm.queries import vocabulary_path


def _texts(docs):
    return [(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()]


def _sorted(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("slice_rows", [4, 1_000])
def test_exact_duplicates(odd_docs, slice_rows):
    groups = defaultdict(list)
    for doc, text in _texts(odd_docs):
        groups[hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()).hexdigest()].append(doc)
    found = exact_dedup.exact_duplicates(odd_docs, slice_rows).collect()
    assert Counter((r["text_sha256"], r["doc_id"]) for r in found) == Counter((k, d) for k, v in groups.items() for d in v)
    for r in found:
        ids = [d for d in groups[r["text_sha256"]] if d is not None]
        assert r["group_size"] == len(groups[r["text_sha256"]]) and r["keep_id"] == min(ids, default=None)
    assert all(n == 1 for n in Counter(r["text_sha256"] for r in found if r["kept"]).values())
    assert exact_dedup.exact_duplicates(odd_docs.limit(0)).count() == 0


def test_boilerplate_is_relative_to_the_site(spark, odd_docs):
    # Made-up pages: "menu" is on every page of site a, but on one page in fifty of site b.
    rows = [(i, f"menu\nstory {i}\n\n menu ", "a", 1) for i in range(20)]
    rows += [(100 + i, "menu\nb" if i == 0 else f"news {i}", "b", 1) for i in range(50)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, n_lines int")
    found = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(pages).collect()}
    assert found[3]["text"] == "story 3\n" and (found[3]["n_lines"], found[3]["n_dropped"]) == (4, 2)
    assert found[100]["text"] == "menu\nb" and len(found) == 70
    same = line_dedup.drop_boilerplate(odd_docs, min_pages=100).select(*odd_docs.columns)
    assert _sorted(same.collect()) == _sorted(odd_docs.collect())
    assert line_dedup.drop_boilerplate(odd_docs.limit(0)).count() == 0


def test_boilerplate_on_few_pages_or_on_a_small_site(spark):
    # Made-up pages: a notice on 2% of a large site, a menu on all five pages of a small one, and a story copied 30 times.
    rows = [(i, f"notice\nstory {i}" if i % 50 == 0 else f"story {i}", "large") for i in range(400)]
    rows += [(1_000 + i, "copied story\n" + " " * (i % 2) + "its end", "large") for i in range(30)]
    rows += [(2_000 + i, f"menu\nnews {i}", "small") for i in range(5)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: text.removeprefix("notice\n").removeprefix("menu\n") for i, text, _ in rows}


def test_near_copies_keep_their_story(spark):
    # Made-up site of 43 pages: a menu on each, and three copies of a story that differ in one line.
    story = "\n".join(f"sentence {i} of a story that was published several times" for i in range(6))
    rows = [(i, f"home | news | about\nthe page about subject {i} has a text of its own", "site") for i in range(40)]
    rows += [(100 + i, f"home | news | about\n{story}\nUpdated at {i} o'clock", "site") for i in range(3)]
    # On another site every page is mostly menu.
    rows += [(200 + i, "home | news | about | contact | terms of use\n" * 2 + f"item {i}", "menus") for i in range(20)]
    found = {r["doc_id"]: r["text"] for r in line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert found == {i: "\n".join(x for x in text.split("\n") if not x.startswith("home |")) for i, text, _ in rows}


def _boilerplate(rows, max_ratio, min_pages):
    """Each host's boilerplate lines, from plain sets."""
    pages = defaultdict(dict)
    for _, text, host in rows:
        pages[host][re.sub(r"[\x20\x09-\x0D]+", " ", text or "")] = {x.strip(" ") for x in (text or "").split("\n")} - {""}
    out = {}
    for host, texts in pages.items():
        on = Counter(x for lines in texts.values() for x in lines)
        often = lambda n: n >= min_pages and n / len(texts) > max_ratio
        repeated = {x for x, n in on.items() if often(n)}
        own = [lines for lines in texts.values() if 2 * sum(map(len, lines & repeated)) <= sum(map(len, lines))]
        proven = Counter(x for lines in own for x in lines & repeated)
        out[host] = {x for x in repeated if often(proven[x]) or 2 * on[x] > len(texts) and on[x] >= 10}
    return out


def test_boilerplate_against_plain_sets(spark):
    rng = random.Random(8)
    lines = ["a", "menu", "terms of use", "contact us today", *(f"line number {i}" for i in range(40))]
    rows = []
    for i in range(400):
        count = rng.choice([0, 1, 3, 6])
        own = [f"own text {i} {j} " + "x" * rng.randrange(40) for j in range(rng.randrange(3))]
        picked = [lines[min(int(rng.expovariate(0.15)), len(lines) - 1)] for _ in range(count)]
        rows.append((i, None if i % 97 == 0 else "\n".join(rng.sample(own + picked, len(own + picked))), rng.choice(["big", "big", "big", "small", None])))
    wanted = _boilerplate(rows, 0.03, 3)
    assert any(wanted.values())
    found = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_ratio=0.03).collect()
    for r in found:
        text, host = next((t, h) for i, t, h in rows if i == r["doc_id"])
        assert r["text"] == (None if text is None else "\n".join(x for x in text.split("\n") if x.strip(" ") not in wanted[host]))


def _similar(docs):
    sets = [set(jaccard.ngrams(None if t is None else t.encode()).tolist()) for _, t in docs]
    linked = [[j for j, b in enumerate(sets) if i != j and (a == b or len(a & b) >= 0.8 * len(a | b))] for i, a in enumerate(sets)]
    out = []
    for i, (doc, _) in enumerate(docs):
        group, todo = {i}, [i]
        while todo:
            new = set(linked[todo.pop()]) - group
            group |= new
            todo += new
        out.append((doc, min((docs[j][0] for j in group if docs[j][0] is not None), default=None), len(linked[i])))
    return _sorted(out)


@pytest.mark.parametrize("block_texts", [3, 1_000])
def test_similar_documents(spark, odd_docs, block_texts):
    rng = random.Random(5)
    base = [str(rng.random()) for _ in range(150)]
    near = []
    for i in range(12):  # made-up near copies, each with one word of its own
        own = list(base)
        own[rng.randrange(150)] = "changed"
        near.append((100 + i, " ".join(own)))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    assert _sorted(jaccard.similar_documents(docs, block_texts=block_texts).collect()) == _similar(_texts(docs))


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_texts_meet_however_many_share_their_prefix(spark, batch_rows):
    # Made-up signatures: the labels of tree 0 start alike, and 60 other texts sort between two similar ones.
    rng = np.random.default_rng(3)
    shape = (62, jaccard.TREES, jaccard.DEPTH)
    signatures = rng.integers(1, 65_535, shape).astype(">u2")
    signatures[-1] = signatures[0]
    signatures[:, 0, :-1] = signatures[0, 0, :-1]
    signatures[0, 0, -1], signatures[-1, 0, -1] = 0, 65_535
    signatures[-1, 1:, 0] += 1
    leaves = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(signatures)], "node long, signature binary")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch_rows)
    try:
        found = {frozenset(r) for r in jaccard.neighbours(leaves, 0.8).collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == {frozenset((0, 61))}


def test_components_of_an_ordered_chain_need_few_rounds(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(components, "stored", lambda df, job: writes.append(job) or stored(df, job))
    chain = [(i, i + 1) for i in range(300)] + [(1_000, 1_001), (5, 5)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert len(found) == 303 and len({found[i] for i in range(301)}) == 1
    assert found[1_000] == found[1_001] != found[0]
    assert len(writes) <= 2 * 14 + 2


def test_components_of_stars_need_one_round(spark, monkeypatch):
    writes = []
    monkeypatch.setattr(components, "stored", lambda df, job: writes.append(job) or stored(df, job))
    stars = [(hub, hub + i) for hub in (0, 10_000) for i in range(1, 2_000)] + [(20_001, 20_000)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(stars, "a long, b long")).collect()}
    assert len(found) == 4_002
    assert all(len({root for node, root in found.items() if node // 10_000 == k}) == 1 for k in range(3)) and len(set(found.values())) == 3
    assert len(writes) == 4  # the edges, the moves and remaining edges of one round, and the result


def test_one_of_each_class_stays(odd_docs):
    kept = jaccard.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, 1, 5, 8, 9, 10, 12}
    assert jaccard.keep_one_of_each(odd_docs.limit(0)).count() == 0


def _overlap(text, items, window=10):
    windows = defaultdict(set)
    for item, content in items:
        w = words((content or "").encode())
        size = min(window, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            windows[tuple(w[i : i + size])].add(item)
    w, hit, found = words((text or "").encode()), set(), set()
    for window, names in windows.items():
        for i in range(len(w) - len(window) + 1):
            if tuple(w[i : i + len(window)]) == window:
                hit |= set(range(i, i + len(window)))
                found |= names
    return len(w), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_overlap(spark, odd_docs, block_bytes):
    docs = odd_docs.where("doc_id is null or doc_id < 11")
    items = [("10", "Fox jumps OVER the lazy dog while seven grey geese watch!"), ("9", "a word"), ("8", "word"), ("7", None), ("6", ""), ("5", "漢字 и")]
    benchmark = spark.createDataFrame([(int(i), t) for i, t in items], "item_id long, text string")
    found = decontaminate.benchmark_overlap(docs, benchmark, ["doc_id"], block_bytes=block_bytes)
    got = found.select("page.doc_id", "n_words", decontaminate.words_hit(F.col("passages")).alias("hit"), "items").collect()
    assert _sorted(got) == _sorted((d, *_overlap(t, items)) for d, t in _texts(docs))
    # The passages do not depend on how the benchmark is cut into blocks.
    whole = decontaminate.benchmark_overlap(docs, benchmark, ["doc_id"])
    assert _sorted(found.select("page", "passages").collect()) == _sorted(whole.select("page", "passages").collect())
    left = decontaminate.remove_contaminated(docs, benchmark)
    assert left.columns == docs.columns and {r["doc_id"] for r in left.collect()} == {5, 6, 7, 10, None}
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_one_benchmark_block_is_held_at_a_time(spark, odd_docs, monkeypatch):
    held, alive, build = [], weakref.WeakSet(), decontaminate.BenchmarkBlock.__init__

    def counted(self, *args):
        gc.collect()
        held.append(len(alive))
        alive.add(self)
        build(self, *args)

    monkeypatch.setattr(decontaminate.BenchmarkBlock, "__init__", counted)
    benchmark = spark.createDataFrame([(i, f"question {i} of a made-up benchmark") for i in range(20)], "item_id long, text string")
    assert decontaminate.benchmark_overlap(odd_docs, benchmark, ["doc_id"], block_bytes=100).count() == odd_docs.count()
    assert len(held) > 3 and max(held) <= 1


def test_suffix_array_orders_all_suffixes():
    text = np.random.default_rng(1).integers(0, 3, 200)
    assert decontaminate.suffix_array(text, 200).tolist() == sorted(range(200), key=lambda i: text[i:].tolist())


def test_chunked_encoding_equals_the_tokenizer(odd_docs, monkeypatch):
    tokenizer = Tokenizer.from_file(vocabulary_path())
    found = bpe.encode_documents(odd_docs, vocabulary_path(), ["doc_id", "text"]).select("page.text", "found.*").collect()
    assert len(found) == odd_docs.count()
    for r in found:
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids and r["n_tokens"] == len(ids)
        assert r["decoded"].decode() == tokenizer.decode(ids, skip_special_tokens=False) == (r["text"] or "")
    monkeypatch.setattr(bpe, "CHUNK_BYTES", 2)
    encoder, rng = bpe.ChunkEncoder(*bpe.read_vocabulary(vocabulary_path())), random.Random(3)
    parts = [*"abé \n\t'rsl!.?1 漢😀<|>", "<|endoftext|>", "'ll", "   "]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=40))
        assert encoder.encode(text.encode()).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_forward_recursion_sums_over_all_state_paths():
    rng = np.random.default_rng(2)
    share = lambda *n: (x := rng.random(n)) / x.sum(axis=-1, keepdims=True)
    model = hmm.HiddenMarkovModel(share(2), share(2, 2), share(2, 3).T)
    texts = [np.array([0, 2, 1, 1]), np.array([2])]
    for text, value in zip(texts, model.log10_likelihoods(texts), strict=True):
        total = 0.0
        for path in np.ndindex(*[2] * len(text)):
            p = model.start[path[0]] * model.emits[text[0], path[0]]
            for t in range(1, len(text)):
                p *= model.moves[path[t - 1], path[t]] * model.emits[text[t], path[t]]
            total += p
        assert value == pytest.approx(np.log10(total))


def test_baum_welch_counts_over_whole_texts():
    rng = np.random.default_rng(5)
    model = hmm.HiddenMarkovModel(rng.dirichlet([1] * 3), rng.dirichlet([2] * 3, 3), rng.dirichlet([1] * 6, 3).T)
    texts = [rng.integers(0, 6, n) for n in (1, 2, 63, 64, 65, 66, 128, 250)]
    starts, moves, emissions = np.zeros(3), np.zeros((3, 3)), np.zeros((6, 3))
    for text in texts:  # the textbook recursions, without any cuts
        ahead, back = [model.start * model.emits[text[0]]], [np.ones(3)]
        for symbol in text[1:]:
            ahead.append(ahead[-1] @ model.moves * model.emits[symbol])
        for symbol in text[:0:-1]:
            back.insert(0, model.moves @ (model.emits[symbol] * back[0]))
        whole = ahead[-1].sum()
        starts += ahead[0] * back[0] / whole
        for t, symbol in enumerate(text):
            emissions[symbol] += ahead[t] * back[t] / whole
            if t:
                moves += np.outer(ahead[t - 1], model.emits[symbol] * back[t]) * model.moves / whole
    found = hmm.expected_counts(model, texts)
    assert found[0] == pytest.approx(starts, abs=1e-3) and found[0].sum() == pytest.approx(len(texts), abs=1e-3)
    assert found[1] == pytest.approx(moves, abs=0.05) and found[1].sum() == pytest.approx(sum(map(len, texts)) - len(texts), abs=0.01)
    assert found[2] == pytest.approx(emissions, abs=0.05)


def test_language_model_counts_and_scores(odd_docs, monkeypatch):
    monkeypatch.setattr(hmm, "SYMBOL_WORDS", 5)
    held_out = F.coalesce(F.col("doc_id") % 4 == 0, F.lit(False))
    rows = _texts(odd_docs)
    tokens = {t: hmm.tokens(None if t is None else t.encode()) for _, t in rows}
    counts = Counter(w for d, t in rows if d is None or d % 4 for w in tokens[t])
    total = sum(counts.values())
    want = []
    for doc, text in rows:
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens[text])
        want.append((doc, len(tokens[text]), sum(w in counts for w in tokens[text]), total, round(float(base), 3)))
    found = hmm.corpus_scores(odd_docs, held_out).collect()
    assert _sorted((r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 3)) for r in found) == _sorted(want)
    assert all(r["score"] < 0 for r in found)
    assert hmm.corpus_scores(odd_docs.limit(0), held_out).count() == 0


def test_classifiers_learn_and_score_every_row(spark, odd_docs):
    rng = random.Random(4)
    # Made-up training texts: an insult marks toxic ones, signs after each word bad ones, and the letters the language.
    rows = []
    for i in range(600):
        toxic, good, lang = i % 3 == 0, i % 2, "ab"[i // 2 % 2]
        text = [rng.choice(["kala", "mana", "taka"] if lang == "a" else ["virti", "swipi", "crixi"]) + rng.choice("xyzw") for _ in range(30)]
        text[7] = "insultword" if toxic else text[7]
        rows.append((i, " ".join(text) if good else "## ".join(text), lang, int(toxic), good))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int")
    train, test = F.col("doc_id") % 5 != 0, table.where("doc_id % 5 = 0")
    fm, svm, kernel = toxicity.train(table, table, train), quality.train(table, table, train), language_id.train(table, train)
    scored = toxicity.toxicity_scores(test, fm, ["toxic"]).select("page.toxic", "found.score").collect()
    assert np.mean([(r["score"] >= 0.5) == r["toxic"] for r in scored]) > 0.95
    assert {r["quality"] for r in quality.keep_good(test, svm).collect()} == {1}
    spoken = language_id.languages(test, kernel, ["lang"]).select("page.lang", "found.lang_pred").collect()
    assert all(r["lang"] == r["lang_pred"] for r in spoken)
    for found in (toxicity.toxicity_scores(odd_docs, fm, ["doc_id"]), quality.quality_scores(odd_docs, svm, ["doc_id"])):
        assert all(0 <= r["found"]["score"] <= 1 for r in found.collect()) and found.count() == odd_docs.count()
    unknown = language_id.languages(odd_docs, kernel, ["doc_id"]).where("found.lang_pred = 'und'").select("page.doc_id").collect()
    assert sorted(r[0] or 0 for r in unknown) == [0, 5, 6, 7]
    nothing = table.limit(0)
    for model in (toxicity.train(table, nothing, train), quality.train(table, nothing, train)):
        assert model is not None
    assert quality.keep_good(nothing, svm).columns == nothing.columns
    assert language_id.languages(test, language_id.train(nothing, train), ["doc_id"]).where("found.lang_pred <> 'und'").count() == 0


def test_every_ngram_of_many_scripts_is_kept():
    rng = np.random.default_rng(2)
    # Made-up languages of random letters: Latin, Cyrillic, Devanagari, Chinese and Korean ranges.
    scripts = {"l": (97, 26), "c": (0x430, 32), "d": (0x905, 50), "z": (0x4E00, 20_000), "k": (0xAC00, 11_000)}
    text = lambda name, n=330: "".join(chr(scripts[name][0] + i) for i in rng.integers(0, scripts[name][1], n)).encode()
    names = [name for name in scripts for _ in range(120)]
    model = language_id.fit([text(name) for name in names], names)
    assert len(model.codes) > 1 << 16 and model.codes[-1] > (0xEA << 16)
    assert [language for language, _ in model.predict([text(name, 5_000) for name in scripts])] == list(scripts)


def test_a_rare_language_is_learned_from_a_large_table(spark):
    rows = [(i, "virti swipi" if i % 2_000 == 7 else "kala mana", "b" if i % 2_000 == 7 else "a") for i in range(6_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.train(table, F.lit(True), rows=40).languages == ["a", "b"]


def test_vocabulary_folder_is_configured():
    assert os.path.exists(vocabulary_path())
