"""Operators that work on counts of lengths and words against brute force, on small made-up rows."""

import collections
import random
import re
import zlib

import numpy as np
import pytest

from urbanlake.llm import best_fit, divergence, packing, spelling

SCHEMA = "doc_id long, text string, lang string, source string, n long, word string"


def made_up_rows():
    """Few letters, so that many words are one edit apart; some languages have no frequent words."""
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choices("abÉé", k=rnd.randint(1, 9))) for _ in range(150)]
    vocabulary += [w[:4] + "x" + w[4:] for w in vocabulary[:40]]
    text = lambda n: rnd.choice([" ", "\n", "7", ", "]).join(rnd.choices(vocabulary, k=n))
    texts = [None, "", "  ", "one", "ÅÅÅÅÅÅÅÅ Ab×÷cdefg <|endoftext|>", "x" * 3000, text(9000)]
    texts += [text(int(rnd.lognormvariate(4, 1)) + 1) for _ in range(150)]
    langs, sources = [*["a"] * 8, "b", None], [*(f"s{i}" for i in range(70)), None]
    rows = [(i, t, rnd.choice(langs), rnd.choice(sources), None, "x") for i, t in enumerate(texts)]
    return [*rows, rows[7], rows[7], (None, "no id", "rare", "only", 1, None)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_best_fit_packs_every_token_once_and_without_gaps(docs, rows, none):
    path = packing.tokenizer_file()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    got = best_fit.pack_best_fit(docs, path, window=256).collect()
    want = []
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want += [(doc_id, i // 256, i, np.array(ids[i : i + 256], "<u4").tobytes()) for i in range(0, len(ids), 256)]
    key = lambda r: (r[0] is None, *(x or 0 for x in r[:3]), r[3])
    assert sorted(((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in got), key=key) == sorted(want, key=key)
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(sequences) <= sum(len(w[3]) // 4 for w in want) / 256 * 1.03 + 1
    assert best_fit.pack_best_fit(none, path).count() == 0


@pytest.mark.parametrize("lengths", [[700, 690, 650], [1025], [2048, 1], list(range(300, 900)), list(range(1, 2049))])
def test_plan_places_every_piece_and_beats_plain_best_fit(lengths):
    counts = np.zeros(2049, np.int64)
    counts[lengths] = np.random.default_rng(1).integers(1, 500, len(lengths))
    plain = best_fit.Sequences(counts, 2048)
    plain.best_fit()
    placed, fill = np.zeros_like(counts), collections.Counter()
    for length, first, pieces, sequence, each, at in best_fit.plan_places(counts, 2048):
        assert first == placed[length]
        placed[length] += pieces
        for i in range(-(-pieces // each)):
            assert fill[sequence + i] == at
            fill[sequence + i] += length * min(each, pieces - i * each)
    assert (placed == counts).all() and max(fill.values()) <= 2048
    assert len(fill) <= plain.opened * 1.002 + 1


def test_source_differences_equal_whole_number_arithmetic(docs, rows, none):
    documents, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for _, text, lang, source, *_ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        documents[lang or ""].update(set(words))
        counts[lang or "", source or ""].update(words)
    want = []
    for lang, in_documents in documents.items():
        kept = [w for w, n in in_documents.items() if n >= 3]
        sources = {s: c for (where, s), c in counts.items() if where == lang}

        def shares(c):
            return [1 + 10**9 * (c[w] + 1) // (sum(c[w] for w in kept) + len(kept)) for w in kept]

        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), collections.Counter()))
        for s in sources:
            pairs = [(-sum((x - y) ** 2 // y for x, y in zip(p[s], p[o])), o.encode(), o) for o in sources if o != s]
            terms = [(-((x - y) ** 2 // y), w.encode(), w) for x, y, w in zip(p[s], q, kept) if x > y and sources[s][w]]
            for part, found in (("pair", pairs), ("term", sorted(terms)[:5])):
                want += [(lang, s, part, item, -v, i + 1) for i, (v, _, item) in enumerate(sorted(found))]
    got = [tuple(r) for r in divergence.source_differences(docs, top=5).collect()]
    assert sorted(got) == sorted(want)
    assert divergence.source_differences(none).count() == 0


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("largest", [10_000, 60])
def test_spellings_equal_comparing_all_words(docs, rows, none, monkeypatch, largest):
    monkeypatch.setattr(spelling, "MAX_BLOCK", largest)
    n = collections.Counter()
    for doc_id, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", lower(text)):
            mark = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            n[word if mark % 31 else word[: mark % len(word)] + word[mark % len(word) + 1 :]] += 1
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 2}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in form.items() if n[f] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    want = [(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n]
    got = spelling.group_spellings(docs, least_letters=5, times=2, wear_every=31)
    order = lambda r: r[0]
    assert sorted((tuple(r) for r in got.collect()), key=order) == sorted(want, key=order)
    assert form and spelling.group_spellings(none).count() == 0
