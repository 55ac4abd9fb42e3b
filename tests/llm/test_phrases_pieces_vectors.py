"""Phrase mining, SentencePiece coding and vector codes against brute force and the library.

All texts and vectors are made up for the tests.
"""

import hashlib
import random
import re
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from rarecast.llm import phrases, sentence_pieces, vector_codes

DOCUMENTS = "doc_id long, text string, lang string, n long, score long, part string"


def documents(rows):
    return [(i, text, lang, 1, 2, "x") for i, (text, lang) in enumerate(rows)]


def brute_phrases(rows, n):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    result = []
    for lang, own in counts.items():
        found = []
        for phrase, a in own.items():
            around = max((b for p, b in own.items() if len(p) == 3 and phrase in (p[:2], p[1:])), default=0)
            if len(phrase) > 1 and a >= 10 and (around < 10 or 100 * around < 50 * a):
                cuts = [(own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, l, r = min((1000000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, rank, p.decode(), -a, l, r, totals[lang], -s)
                   for rank, (s, a, p, l, r) in enumerate(sorted(found)[:n], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def phrase_rows():
    draw = random.Random(2)
    words = ["The", "cat", "sat", "on", "mat,", "new", "york", "city", "é", "漢字", "a.", "b\tc", "big\nred", "\x1cx", "\xa0"]
    rows = [(" ".join(draw.choices(words, range(len(words), 0, -1), k=30)), draw.choice(["en", "de", None])) for _ in range(300)]
    rows += [("see new york city now", "en")] * 40 + [("one two " * 3000, "fr"), (None, "en"), ("", None), (" \n", "es")]
    return rows


@pytest.mark.parametrize("n", [3, 25, 2000])
def test_phrases_equal_those_of_a_full_count(spark, phrase_rows, n):
    docs = spark.createDataFrame(documents(phrase_rows), DOCUMENTS)
    assert sorted(map(tuple, phrases.collocations(docs, n=n).collect())) == brute_phrases(phrase_rows, n)


def test_frontiers_grow_until_enough_phrases_are_left(spark):
    # The 30 best pairs all lie in triples that score far less, so the first frontier leaves nothing.
    rows = [(f"p{i} q{i} {end} . " * 10, "en") for i in range(30) for end in ("here", "there")]
    rows += [(f"x y{i} . " * (12 + i), "en") for i in range(30)]
    docs = spark.createDataFrame(documents(rows), DOCUMENTS)
    assert sorted(map(tuple, phrases.collocations(docs, n=5).collect())) == brute_phrases(rows, 5)


def test_scores_beyond_64_bits_are_exact(spark):
    a, l, r = 3 * 10 ** 12 + 1, 3 * 10 ** 12 + 7, 5 * 10 ** 12 + 3
    pair = spark.createDataFrame([("en", "x y", a)], "lang string, phrase string, n long")
    words = spark.createDataFrame([("en", "x", l), ("en", "y", r)], "lang string, phrase string, n long")
    assert phrases.scored(pair, words, 2).first().score == 1000000 * a * a // (l * r)


ODD_TEXTS = [None, "", " ", "  a", "a  b ", "▁x", "\x00a\n\n b", "<s> </s> <0x41> <unk>", " " * 40 + "1", " " * 14 + "x", "².x a².",
             "漢字🙂é ̈ é", "word " * 5000, "q" * 3000]


def test_piece_coding_equals_the_library():
    model = sentence_pieces.vocabulary()
    own, library = sentence_pieces.coder(model), SentencePieceProcessor(model_proto=model)
    draw = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS] + [" " * n + "é" for n in range(50)]
    texts += ["".join(draw.choices("aeinrst  é漢🙂'1.\n▁ou\t²", k=draw.randint(0, 200))) for _ in range(1000)]
    texts += ["".join(map(chr, draw.choices(range(1, 0x3000), k=60))) for _ in range(500)]
    for text in texts:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert list(array("I", own.encode(text))) == ids
        assert own.decode(own.encode(text)) == library.decode(ids)


def test_piece_digests_of_documents(spark, corpus):
    folder = corpus("documents", documents([(t, "en") for t in ODD_TEXTS]), DOCUMENTS)
    library = SentencePieceProcessor(model_proto=sentence_pieces.vocabulary())
    for row in sentence_pieces.piece_documents(spark, folder).collect():
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


VECTORS = "vec_id long, embedding array<float>, label int, error long, values string, key int"


def brute_codes(vectors):
    parts = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64).reshape(len(vectors), 4, -1)
    books = parts[:256].transpose(1, 0, 2).copy()

    def nearest():
        apart = ((parts.transpose(1, 0, 2)[:, :, None] - books[:, None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2)

    for _ in range(4):
        index, _ = nearest()
        for p in range(4):
            for e in set(index[p]):
                books[p, e] = parts[index[p] == e, p].sum(axis=0) // (index[p] == e).sum()
    index, error = nearest()
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return [bytes(i.tolist()).hex() for i in index.T], error.sum(axis=0), digest


@pytest.mark.parametrize("size", [5, 700])
def test_vector_codes_equal_those_of_all_distances(spark, corpus, size):
    draw = random.Random(size)
    # Coarse values give many ties; one label has most of the vectors.
    vectors = [[draw.randint(-9, 9) / 8 for _ in range(12)] for _ in range(size)]
    vectors[-1] = vectors[0]
    labels = [draw.choice([1, 1, 1, 1, 2, None]) for _ in vectors]
    rows = [(i, v, l, 1, "x", 2) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [None, [0.0] * 11 + [None], [float("nan")] * 12, [float("-inf")] * 12]
    rows += [(-i, v, 1, 1, "x", 2) for i, v in enumerate(odd, 1)]
    draw.shuffle(rows)
    found = {r.vec_id: r for r in vector_codes.vector_codes(spark, corpus("embeddings", rows, VECTORS)).collect()}
    codes, errors, digest = brute_codes(vectors)
    assert found.keys() == set(range(size))
    for i in found:
        same = sum(int(e) for e, l in zip(errors, labels) if l == labels[i])
        assert tuple(found[i]) == (i, codes[i], errors[i], same, digest)


def test_vectors_of_other_lengths_and_sizes(spark):
    rows = [(1, [1.0] * 5, 1), (2, [1.0] * 5 + [0.0], 1), (3, [], None), (None, [3e30], 1)]
    coded, books = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    found = {r.id: tuple(r.indexes) for r in coded.collect()}
    assert found[1] == found[2] != found[3] and books.shape == (4, 4, 2)


def test_empty_tables_and_no_whole_vectors(spark, corpus):
    corpus("documents", [], DOCUMENTS)
    folder = corpus("embeddings", [(1, None, 1, 1, "x", 2)], VECTORS)
    for job in (phrases.document_phrases, sentence_pieces.piece_documents, vector_codes.vector_codes):
        assert job(spark, folder).count() == 0


def test_phrase_counters_are_bounded_over_all_languages():
    from collections import Counter
    from rarecast.llm.phrases import counted
    found = [(f"lang{i % 5}", [b"a%d" % i, b"b"]) for i in range(100)]
    parts, total = [], Counter()
    for lang, counts in counted(iter(found), most=12):
        parts.append(len(counts))
        total.update({(lang, phrase): n for phrase, n in counts.items()})
    assert max(parts) <= 14 and len(parts) > 5
    assert total == Counter((lang, phrase) for lang, phrases in found for phrase in phrases)
