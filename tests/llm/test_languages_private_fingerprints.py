"""Languages by held-out accuracy, personal data against plain regular expressions, fingerprints against brute force."""

import base64
import os
import re

import numpy as np
from pyspark.sql import functions as F

from rostersync.llm import fingerprints as prints
from rostersync.llm import jobs, languages
from rostersync.llm.private import learn_spans, private_spans, redacted
from rostersync.llm.vocabularies import read_vocabulary, tokenizer_path


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = jobs.identify_languages(spark, sf001).where("held_out").join(docs.where("lang IS NOT NULL"), "doc_id")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.98


def test_texts_without_letters_and_without_training(spark):
    vocabulary = read_vocabulary(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    table = spark.createDataFrame([("the house and the garden", "en"), ("das Haus und der Garten", "de"), (None, "en"), ("12 !", "de"), ("", None)],
                                  "text string, lang string")
    model = languages.learn_languages(table, vocabulary)
    assert [r[0].language for r in table.select(languages.language(F.col("text"), model)).collect()] == ["en", "de", "und", "und", "und"]
    untaught = languages.learn_languages(table.limit(0), vocabulary)
    assert {tuple(r[0]) for r in table.select(languages.language(F.col("text"), untaught)).collect()} == {("und", 0.0)}


def test_sums_over_all_segmentations(spark):
    """Every way to cut short words is listed; pieces and probabilities are made up for the test."""
    tokens = [b" ", b"a", b"b", b"ab", b"ba", b" a", b"aba", b" abab"]
    pieces, longest = languages.pieces_of(b"\n".join(base64.b64encode(x) + b" 0" for x in tokens))
    chances = np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 2).T
    model = languages.LanguageModel(["x", "y"], pieces, longest, np.log(np.r_[chances, [[1e-300, 1e-300]]]))
    model.logs[-1] = -np.inf
    chance = {x: chances[np.searchsorted(pieces, languages.pieces_of(base64.b64encode(x) + b" 0")[0][0])] for x in tokens}

    def cuts(word):
        return [[word[:i], *rest] for i in range(1, len(word) + 1) if word[:i] in chance for rest in cuts(word[i:])] if word else [[]]

    words = [b" a", b" ab", b" abab", b" babaab", b" ab"]
    times = np.arange(10.0).reshape(5, 2)
    expected = {x: np.zeros(2) for x in tokens}
    for own, matrix in languages._by_length(words):
        total = languages._forward(matrix, model)[0][-1]
        for i, logs in zip(own, total):
            ways = [(cut, np.prod([chance[x] for x in cut], axis=0)) for cut in cuts(words[i])]
            whole = sum(p for _, p in ways)
            assert np.allclose(logs, np.log(whole))
            for cut, p in ways:
                for x in cut:
                    expected[x] += times[i] * p / whole
    found = languages.expected_pieces(words, times, model)
    for x, n in expected.items():
        assert np.allclose(found[np.searchsorted(pieces, languages.pieces_of(base64.b64encode(x) + b" 0")[0][0])], n)


def test_very_long_words_and_ties_have_a_language(spark):
    table = spark.createDataFrame([("haus" * 20000, "de"), ("house" * 20000, "en"), ("zz", None)], "text string, lang string")
    vocabulary = read_vocabulary(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    model = languages.learn_languages(table, vocabulary)
    assert [r[0].language for r in table.limit(2).select(languages.language(F.col("text"), model)).collect()] == ["de", "en"]
    even = languages.LanguageModel(["b", "c"], model.pieces, model.longest, np.repeat(model.logs[:, :1], 2, axis=1))
    assert {tuple(r[0]) for r in table.select(languages.language(F.col("text"), even)).collect()} == {("b", 0.5)}


# Made up for the test; none of these belongs to anyone.
PRIVATE = [
    None, "", "mail a.b@host.example.com_c@d.ef, or x@y", "1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.2.3.4", "4111 1111 1111 1111 then 4111 1111 1111 1112",
    "+1 (442) 555-2960 +12 +1234567890123456", "é🙂 a@b.cd 🙂 10.0.0.1", "9" * 50000, "a" * 50000 + "@b.c" + ".d" * 20000, "call (442) 555-2960 now",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        doubled = [int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def test_strict_spans_equal_plain_patterns(spark):
    table = spark.createDataFrame(list(enumerate(PRIVATE)), "doc_id long, text string")
    spans = private_spans(F.col("text"), learn_spans(table))
    for row in table.select("doc_id", spans.alias("spans")).collect():
        text = PRIVATE[row.doc_id] or ""
        if len(text) == 50000:
            assert row.spans == []  # the plain patterns take too long here
            continue
        plain = [(k, m.start(), m.end()) for k, p in PATTERNS.items() if len(text) < 1000 for m in re.finditer(p, text) if valid(k, m.group())]
        if len(text) < 1000:
            assert [(s.kind, s.start, s.end) for s in row.spans if s.strict] == plain
        else:
            assert [(s.kind, s.start, s.end) for s in row.spans] == [("email", 0, len(text))]


def test_classifier_tells_phone_numbers_from_other_numbers(spark, sf001):
    """Numbers and addresses are made up for the test."""
    right = ["please call 442-555-2960 today", "phone: (442) 555-2960", "write to jo [at] example [dot] com"]
    wrong = ["ISBN 442-555-2960", "part no 442 555 2960", "see invoice 442-555-2960 again", "serial: 442.555.2960"]
    table = spark.createDataFrame([(x,) for x in right + wrong], "text string")
    for corpus in (spark.read.parquet(os.path.join(sf001, "documents.parquet")), table.limit(0)):
        spans = private_spans(F.col("text"), learn_spans(corpus))
        found = {row.text: len(row.spans) for row in table.select("text", spans.alias("spans")).collect()}
        assert found == dict.fromkeys(right, 1) | dict.fromkeys(wrong, 0)


def test_redacted_text(spark):
    table = spark.createDataFrame([("é a@b.cd, 10.0.0.1!",), ("clean",), (None,)], "text string")
    spans = private_spans(F.col("text"), learn_spans(table))
    assert [r[0] for r in table.select(redacted(F.col("text"), spans)).collect()] == ["é <email>, <ip>!", "clean", None]


def test_fingerprints_of_equal_and_similar_texts(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), " ".join(words), " ".join(words[:195] + ["x"] * 5), " ".join(reversed(words)), "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(prints.fingerprints(table, ["doc_id"]).collect())
    apart = lambda a, b: bin((found[a] ^ found[b]) & (2**64 - 1)).count("1")
    assert len(found) == 6 and apart(0, 1) == 0 and apart(0, 2) < 16 < apart(0, 3) and apart(4, 5) == 0


def test_block_tables_find_all_near_fingerprints(spark):
    values = spark.range(400).select(F.xxhash64("id").alias("fingerprint"))
    flips = spark.range(400).select((F.xxhash64("id").bitwiseXOR(F.expr("shiftleft(1L, int(id % 64))")).bitwiseXOR(
        F.expr("shiftleft(1L, int(id * 7 % 61))")).bitwiseXOR(F.expr("shiftleft(id % 3, 60)"))).alias("fingerprint"))
    a, b = ([r[0] for r in x.distinct().collect()] for x in (values, flips))
    plain = {(x, y) for x in a for y in b if bin((x ^ y) & (2**64 - 1)).count("1") <= 3}
    assert {(r.query, r.target) for r in prints.within_distance(values, flips, 3).collect()} == plain and len(plain) >= 400
