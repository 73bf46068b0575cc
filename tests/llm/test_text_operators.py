"""Text operators against brute force, the tokenizers library and odd rows.

All texts are made up for the tests; personal data in them is invented.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from matchup_analytics.llm import bpe, decontamination, jaccard_join, language_id, language_model
from matchup_analytics.llm import personal_data, repetition, toxicity, url_filter
from matchup_analytics.llm.text_arrays import texts_of

WORDS = "the of and river stone green walks under bright old tower sings while rain falls on quiet town".split()
SCHEMA = "doc_id long, text string, lang string, size int, terms string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _texts() -> list[str | None]:
    rng = random.Random(3)
    prose = [" ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(rng.randrange(20, 90))) for _ in range(60)]
    near = [p.replace(p.split()[3], "changed", 1) for p in prose[:10]]
    odd = [None, "", "  \n\t ", "one", "One", "É ß 漢字 😀", "x" * 20000, "la la " * 400, "a@b.co +1 (555) 010-9999 1.2.3.4"]
    return [*prose, *near, *prose[:5], *odd, "Line.\nLine.\nLine.\n" * 9]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, i, None) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repetition_counts(docs):
    got = {r.doc_id: r for r in repetition.repetition_report(docs).collect()}
    for i, text in enumerate(_texts()):
        words = _split(text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        marked = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(marked))
    assert repetition.keep_clean(docs).columns == docs.columns


def test_encoding_matches_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in bpe.encoding_digests(docs, path).collect()}
    for i, text in enumerate(_texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        decoded = library.decode(ids, skip_special_tokens=False)
        assert got[i].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


def test_decoding_of_ids_matches_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    library = Tokenizer.from_file(path)
    encoded = bpe.encode_documents(docs, path)
    ids = {r.doc_id: r.ids for r in encoded.collect()}
    got = {r.doc_id: r.text for r in bpe.decode_documents(encoded, path).collect()}
    assert got == {i: library.decode(x, skip_special_tokens=False) for i, x in ids.items()}


def test_jaccard_components(docs):
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_documents(docs, 4, 85).collect()}
    sets = []
    for text in _texts():
        words = _split((text or "").translate(LOWER))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    part = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((part[i], part[j]))
                part = [low if p == high else p for p in part]
    assert got == {i: (len(s), part[i]) for i, s in enumerate(sets)}


def test_contamination(spark, docs):
    items = [(1, " ".join(_texts()[0].split()[2:18])), (2, "One"), (3, None), (4, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert (got[0].n_hit, got[0].n_items, got[0].contaminated) == (16, 1, True)
    short = {i for i, t in enumerate(_texts()) if t in ("one", "One")}
    copies = {i for i, t in enumerate(_texts()) if t and items[0][1] in t}
    near = {i for i, r in got.items() if r.n_hit} - short - copies
    assert short | copies <= {i for i, r in got.items() if r.contaminated} and near <= set(range(60, 70))
    assert decontamination.drop_contaminated(docs, benchmark).columns == docs.columns


def test_short_items_inside_long_ones(spark):
    words = [f"w{i}" for i in range(200)]
    cuts = [(49, 62), (51, 53), (60, 64), (100, 103), (100, 101)]
    benchmark = spark.createDataFrame([(i, " ".join(words[a:b])) for i, (a, b) in enumerate(cuts)], "item_id long, text string")
    row = decontamination.find_contamination(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"), benchmark).first()
    assert row.n_hit == len({k for a, b in cuts for k in range(a, b)}) and row.contaminated


def test_personal_data(spark, docs):
    made = [(i, f"{w} Zorblatt wrote from zed@mail.example about {w}{w}") for i, w in enumerate(WORDS[:8])]
    made += [(100 + i, f"other text {i} about fruit and things") for i in range(400)]
    frame = spark.createDataFrame(made, "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(frame).collect()}
    assert found[0].n_email == 1 and "term:4:12" in found[0].spans and found[100].spans == ""
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).collect()}
    assert clean[83] == "[EMAIL] [PHONE] [IP]" and clean[75] is None and len(clean) == docs.count()


def test_terms_in_copies_and_signatures(spark):
    rng = random.Random(5)
    bodies = [[f"w{rng.randrange(9000)}" for _ in range(60)] for _ in range(30)]
    bodies += [[*bodies[0][:k % 50], f"edit{k}", *bodies[0][k % 50 + 1 :]] for k in range(100)]
    ends = ["glimmer" if k == 0 or k >= 30 else "" for k in range(130)]
    made = [f"{' '.join(b)} yours sincerely Doctor Zorblatt zed@mail.example {e}" for b, e in zip(bodies, ends)]
    made += [f"other text {i} about fruit and things" for i in range(1500)]
    frame = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    terms = {r.term for r in personal_data.disclosing_terms(frame).collect()}
    assert "zorblatt" in terms and "glimmer" not in terms


def test_short_terms_and_user_names(spark):
    made = [f"{w} Li 李 jdoe42 zed@mail.example 10.77.0.7 on {w}{w}" for w in WORDS[:8]]
    made += [f"other text {i} on fruit and things" for i in range(400)]
    frame = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    assert {r.term for r in personal_data.disclosing_terms(frame).collect()} == {"li", "李", "jdoe42"}


def test_language_scores(docs):
    rows = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    learned = [i for i in rows if not rows[i].held_out]
    counts = Counter(w for i in learned for w in [*_split((_texts()[i] or "").translate(LOWER)), None])
    total = sum(counts.values())
    for i, text in enumerate(_texts()):
        words = [*_split((text or "").translate(LOWER)), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert rows[i].base_score == pytest.approx(base) and rows[i].n_tokens == len(words)


def test_network_learns_from_every_text(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SAMPLE", 0)
    trained = []
    new = language_model.Attention.new
    monkeypatch.setattr(language_model.Attention, "new", lambda counts: trained.append(new(counts)) or trained[0])
    texts = [f"{w} {w}{i} tower" for i, w in enumerate(WORDS)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in language_model.score_documents(frame).collect()}
    before = new(np.zeros(language_model.PIECES)).weights["first"]
    changed = (trained[0].weights["first"] != before).any(axis=1)
    for i, text in enumerate(texts):
        tokens = language_model.Tokens.of(texts_of(pa.array([text]), lower=True))
        assert rows[i].held_out or changed[tokens.first[:-1]].all()


def test_network_predicts_subword_ids():
    network = language_model.Attention.new(np.arange(language_model.PIECES) % 97.0)
    tokens = language_model.Tokens.of(texts_of(pa.array(["the old tower sings on"]), lower=True))
    total = 0
    for piece in range(language_model.PIECES):
        tokens.first[-1] = piece
        total += 10.0 ** network.id_scores(tokens)[-1]
    assert total == pytest.approx(1, abs=1e-4)


def test_network_gradients():
    network = language_model.Attention.new(np.arange(language_model.PIECES) % 97.0)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    tokens = language_model.Tokens.of(texts_of(pa.array([" ".join(WORDS), "rain falls"]), lower=True))
    blocks = language_model.Blocks.of(tokens)
    target = np.full(blocks.first[:, language_model.BLOCK :].shape, -1)
    target.ravel()[blocks.place] = tokens.first
    found = network.gradients(blocks.first, blocks.last, blocks.visible, target)
    assert set(found) == set(network.weights)
    for name, weight in network.weights.items():
        at = np.unravel_index(np.argmax(np.abs(found[name])), weight.shape)
        losses = []
        for step in (2e-3, -4e-3):
            weight[at] += step
            losses.append(-network.id_scores(tokens).mean() * np.log(10))
        assert (losses[0] - losses[1]) / 4e-3 == pytest.approx(found[name][at], rel=0.02), name
        weight[at] += 2e-3


def test_urls(spark):
    urls = ["https://A.org/x?q", "http://m.example.org/es/1", None, "no scheme", "http://a.net/é", "http://a.com/de/1", "http://b.org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.org", "/x", "org/", "allow")
    assert got[1].rule == "example.org/es/" and got[5].verdict == "block" and got[6].rule is None
    assert (got[2].host, got[3].path) == ("", "") and all(r.verdict in ("allow", "block") for r in got.values())


def test_language_frequencies_cover_all_texts(spark, monkeypatch):
    given, train = [], language_id.train
    monkeypatch.setattr(language_id, "SAMPLE", 10)
    monkeypatch.setattr(language_id, "train", lambda *args: given.append(args) or train(*args))
    frame = spark.createDataFrame([(i, f"text {w}", "en") for i, w in enumerate(WORDS * 9)], "doc_id long, text string, lang string")
    learned = [r.doc_id for r in language_id.identify_languages(frame).collect() if not r.held_out]
    found = np.zeros(language_id.SLOTS)
    for i in learned:
        found[np.unique(np.concatenate(language_id._ngrams(texts_of(pa.array([f"text {(WORDS * 9)[i]}"]), lower=True))))] += 1
    assert given[0][3] == len(learned) and (given[0][2] == found).all()


def test_languages_and_toxicity_of_odd_rows(spark, docs, empty):
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(docs).collect()}
    assert found[75] == found[76] == "und" and found[0] == "en"
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(70, None)], "doc_id long, toxic int")
    assert toxicity.grade_toxicity(docs, labels).count() == docs.count()
    assert toxicity.grade_toxicity(empty, labels).count() == 0


@pytest.mark.parametrize("operator", [repetition.repetition_report, personal_data.find_personal_data, language_id.identify_languages, language_model.score_documents, jaccard_join.keep_one_of_each])
def test_empty_tables(empty, operator):
    assert operator(empty).count() == 0
