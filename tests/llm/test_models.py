"""Classifiers by their accuracy on held-out, made-up text, and personal data by plain patterns."""

import random
import re
import time
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from rillet.llm import language, pii, quality
from tests.llm.conftest import made_text


def test_quality_on_held_out_documents(spark, documents):
    good = [(k, made_text(k)) for k in range(200)]
    bad = [(1000 + k, re.sub(r"(\w+)", r"\1!!", made_text(k, 30)).upper()) for k in range(60)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    labels = labels.unionByName(labels.limit(5)).unionByName(spark.createDataFrame([(1, None), (None, 1)], labels.schema))
    model = quality.learn_quality(docs.filter("doc_id % 3 != 0"), labels)
    scored = quality.score_quality(docs.filter("doc_id % 3 = 0"), model)
    assert scored.filter((F.col("predicted") == 1) != (F.col("doc_id") < 1000)).count() == 0
    odd = quality.score_quality(documents, model).collect()
    assert len(odd) == documents.count() and all(0 <= r.score <= 1 for r in odd)
    one_class = quality.learn_quality(docs, labels.filter("quality = 0"))
    assert one_class.score("any") < 0.5
    assert quality.learn_quality(docs.limit(0), labels).score(None) >= 0.5


def test_labels_of_other_documents_change_nothing(spark):
    docs = spark.createDataFrame([(k, made_text(k) if k % 2 else made_text(k).upper()) for k in range(90)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality")
    flipped = labels.selectExpr("doc_id", "IF(doc_id % 3 = 1, 1 - quality, quality) AS quality")
    learned = [quality.learn_quality(docs.filter("doc_id % 3 <> 1"), own, fitted_per_class=10) for own in (labels, flipped)]
    assert all((getattr(learned[0], name) == getattr(learned[1], name)).all() for name in ("ratios", "weights"))


def test_words_have_letters_and_keep_their_marks():
    assert language.words_of("½ ② ① 12 _ ٣ Ⅷ") == [] and language.words_of(None) == []
    assert language.words_of("Größe हिन्दी e\u0301té 1a") == ["größe", "हिन्दी", "e\u0301té", "a"]


def test_long_runs_of_digits_take_linear_time():
    text = "7" * 400_000 + " 10.0.0.1 " + "1." * 100_000
    began = time.monotonic()
    assert pii.Span(400_001, 400_009, "ip") in pii.strict_spans(text)
    pii.SpanModel().spans(text)
    assert time.monotonic() - began < 30


def test_all_segmentations_are_summed():
    pieces = language.Pieces(language._vocabulary(None))
    chances = np.vstack([np.random.default_rng(0).random((pieces.size, 2)) / 100, np.zeros(2)])
    known = {pieces.model.id_to_piece(int(i)): chances[i] for i in pieces.ids}

    def slow(text):
        if not text:
            return np.ones(2)
        return slow(text[:-1]) * language.UNKNOWN + sum(
            (slow(text[:k]) * known[text[k:]] for k in range(len(text)) if text[k:] in known), np.zeros(2))

    words = ["the", "inhouse", "éàü", "x", "语言"]
    assert np.allclose(language.word_log_probabilities(words, pieces, chances),
                       [np.log(slow(language.START + w)) for w in words])


def test_languages_of_held_out_documents(spark, documents):
    rows = [(k, made_text(k).translate(str.maketrans("abcdefghij", letters)), lang)
            for k in range(40) for lang, letters in (("aa", "abcdefghij"), ("bb", "klmnopqrst"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    learned = language.learn_languages(docs.filter("doc_id < 20"))
    found = language.identify_languages(docs.filter("doc_id >= 20"), learned)
    assert found.filter("lang_pred != lang").count() == 0
    odd = {(r.text, r.lang_pred) for r in language.identify_languages(documents, learned).collect()}
    assert {(None, "und"), ("", "und"), (" \n\t", "und")} <= odd and ("one", "und") not in odd
    assert language.identify_languages(docs, {}).filter("lang_pred != 'und'").count() == 0


# Invented addresses and numbers.
TEXT = ("write a.b+c@mail.example.com or x@y, host 10.0.0.1 not 300.1.1.1; card 4111 1111 1111 1111, not "
        "4111 1111 1111 1112; call +1 (212) 555-0147 12345678901")


def test_strict_spans_are_those_of_the_patterns():
    kinds = {s.kind: TEXT[s.start:s.end] for s in pii.strict_spans(TEXT)}
    assert kinds == {"email": "a.b+c@mail.example.com", "ip": "10.0.0.1", "card": "4111 1111 1111 1111"}
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in ("a@b.c@d.e.f", "@@a@b", "x@y x@y.z.", "a@b.cd@e.f g@h.i", "@" * 50):
        assert [m.span() for m in pattern.finditer(text)] == [(s.start, s.end) for s in pii.strict_spans(text)]


def test_trees_add_numbers_that_the_strict_format_misses(spark, documents):
    rng = np.random.default_rng(3)
    rows = []
    for k in range(300):  # invented phone numbers and random long numbers
        n = rng.integers(0, 10, 20)
        rows.append((f"call +1 ({n[0]}{n[1]}2) 555-01{n[2]}{n[3]} now",))
        rows.append((f"number {''.join(map(str, n[:16]))} and {n[0]}.{n[1]}00.{n[2]}00.{900 + n[3]} end",))
        rows.append((f"mail u{n[0]}{n[1]}@mail.example.com x (212) 555 (999 999) 9",))
    model = pii.learn_spans(spark.createDataFrame(rows, "text string"))
    assert all(span in model.spans(TEXT) for span in [(s.kind, s.start, s.end, True) for s in pii.strict_spans(TEXT)])
    assert pii.learn_spans(documents).trees is None
    clean = spark.createDataFrame([("mail a@b.example now 10.0.0.1",), (None,), ("",), ("plain",)], "text string")
    assert {r.text for r in pii.redact(clean, model).collect()} == {"mail [EMAIL] now [IP]", None, "", "plain"}


def test_spelled_out_addresses_are_found_without_wrong_ones(spark):
    # Invented addresses.
    rows = [(f"{made_text(k)} {'ab' * (k % 5 + 1)}{k}@mail{k % 9}.example.com {made_text(k + 1)}",) for k in range(200)]
    docs = spark.createDataFrame(rows, "text string")
    text = "Write to jane (at) example (dot) org today. Bought 3 @ 4.50 each, meet me @ noon. Then go."
    want = "Write to [EMAIL] today. Bought 3 @ 4.50 each, meet me @ noon. Then go."
    numbers = spark.createDataFrame([(f"{made_text(k, 1)} {k}.50 now",) for k in range(50)], "text string")
    model = pii.learn_spans(docs.unionByName(numbers))
    assert pii.redact(spark.createDataFrame([(text,)], "text string"), model).first().text == want


def test_frequent_formats_leave_room_for_rare_kinds(spark):
    # Invented numbers: very many cards in 30 formats, few phone numbers.
    cards = [f"4111 1111 {5000 + 7 * k} 111{c}" for k in range(30) for c in range(10)]
    few = [(f"{'call' if k % 2 else 'or'} +1 (212) 555-{1000 + 37 * k} or 12{k % 10} 555 {100 + k}",) for k in range(30)]
    model = pii.learn_spans(spark.createDataFrame([(c,) for c in cards * 20] + few, "text string"))
    assert "phone" in model.thresholds


def test_rare_examples_count_beside_very_many_frequent_ones(spark):
    # Invented numbers: cards, as many formats with a wrong check digit, and a few numbers that are only too short.
    rng = random.Random(5)

    def number(digits, right):
        while True:
            lengths = [rng.randint(3, 6), *(rng.randint(2, 6) for _ in range(rng.randint(2, 5)))]
            groups = ["".join(rng.choices("0123456789", k=k)) for k in lengths]
            if sum(lengths) in digits and pii._luhn("".join(groups)) == right:
                return " ".join(groups)

    frequent = [number(range(14, 20), False) for _ in range(24_000)]
    assert len({tuple(pii.span_features(n, pii.Span(0, len(n), "card"))) for n in frequent}) > 20_000
    rare = [number(range(9, 13), True) for _ in range(900)]
    cards = [number(range(14, 20), True) for _ in range(900)]
    texts = [(", ".join(part),) for numbers in (frequent * 2, rare, cards) for part in (numbers[k::60] for k in range(60))]
    docs = spark.createDataFrame(texts, "text string")
    model = pii.learn_spans(docs)
    assert "card" in model.thresholds
    assert not [n for n in rare if any(s[0] == "card" for s in model.spans(n))]
    redacted = [r.text for r in corpus_pipeline.redact_personal_data(spark, docs, "").collect()]
    assert not [text for text in redacted[60:120] if "[CARD]" in text]  # those of the rare numbers
    assert all("[CARD]" in text for text in redacted[120:])


def test_every_plain_run_of_a_text_is_an_example():
    # Made-up sentences: each end of one looks like an address, and so does each number after a word.
    text = "We saw it. Then longer words came. And nothing followed. See pages 12.5 and lines 3.75 there"
    runs = [features[0] for kind, right, features in pii._told(text) if kind == "email" and not right]
    assert runs == [len(word) for word in ("saw", "words", "nothing", "pages", "lines")]


def test_fitting_holds_no_values_of_all_rows():
    rows, labels = [np.arange(2000, dtype=np.int32)] * 2000, np.arange(2000) % 2
    tracemalloc.start()
    quality.fit_linear_svm(rows, labels, np.ones(2000), epochs=1)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 4_000_000  # the values of all rows take 32 MB


def test_passes_do_not_plan_the_examples_again(spark, monkeypatch, capsys):
    monkeypatch.setattr(pii, "boost", lambda examples, weights: examples.explain() or {})
    # Numbers made up for the test.
    texts = [(f"call +49 30 1234{n:04d} or 030 1234 {n:04d} and 1234 5678 9012 {n:04d}",) for n in range(50)]
    pii.learn_spans(spark.createDataFrame(texts, "text string"))
    plan = capsys.readouterr().out
    assert "InMemoryTableScan" in plan and "Aggregate" not in plan
