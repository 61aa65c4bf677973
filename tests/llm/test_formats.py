"""Archives, packing, chat formatting and page text by round trips and small cases."""

import base64
import hashlib
import json
import os
from types import SimpleNamespace

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from rillet.llm import chat, extraction, jobs, packing, warc

DATE = "2026-01-31T00:00:00Z"


def test_archive_round_trip(spark, tmp_path):
    rows = [(5, "http://a.example/x", "<p>"), (3, "http://b.example/", "<p>"), (3, "http://b.example/", "<p>"),
            (None, None, None), (9, "http://ü.example/a b", "<p>"), (None, "u", ""), (7, None, "é" * 10)]
    rows += [(100 + k, f"http://c.example/{k}", f"<p>{k}" * 500) for k in range(60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = []
    for k in (2, 5):
        folder = str(tmp_path / str(k))
        warc.write_archive(pages.repartition(k), folder, DATE, file_bytes=3000, shard_bytes=20_000)
        files.append({f: hashlib.sha1(open(f"{folder}/{f}", "rb").read()).digest() for f in os.listdir(folder) if f.endswith("gz")})
    assert files[0] == files[1] and len(files[0]) > 3
    back = warc.read_archive(spark, folder).collect()
    assert len(back) == len(rows)
    stored = {(r.page_id, bytes(r.payload)) for r in back if r.record_type == "response"}
    assert stored == {(3, b"<p>"), (7, ("é" * 10).encode()), (None, b"")} | {(i, h.encode()) for i, _, h in rows[7:]}
    assert sorted((r.page_id, r.refers_to) for r in back if r.record_type == "revisit" and r.payload_bytes) == [(3, 3), (5, 3), (9, 3)]
    warc.write_archive(pages.limit(0), str(tmp_path / "none"), DATE)
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_archived_pages_against_plain_digests(spark, tmp_path):
    html = [None, "", "<p>é🙂", "x" * 70_000, *(f"<p>{k % 7}" for k in range(60))]
    rows = [(900 - k, f"http://{k % 5}.example/{k}", text) for k, text in enumerate(html)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4).write.parquet(f"{tmp_path}/pages.parquet")
    first = {}
    for page_id, _, text in sorted(rows):
        first.setdefault(text or "", page_id)
    expected = []
    for page_id, _, text in rows:
        payload, origin = (text or "").encode(), first[text or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *(("response", None) if origin == page_id else ("revisit", origin))))
    assert sorted(map(tuple, jobs.archive_pages_job(spark, str(tmp_path)).collect())) == sorted(expected)


def test_curve_visits_neighbours():
    grid = np.array([[i, j, k] for i in range(8) for j in range(8) for k in range(8)])
    path = grid[np.argsort(packing.hilbert_key(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_packing_keeps_every_token(documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = packing.WordTokens(file)
    odd = "The,cat's Ünder...,, İstanbul ΣΑΣ 12a b c\td <|endoftext|> é ,. . A,"
    for text in [r.text or "" for r in documents.collect()] + [odd]:
        assert tokens(text) == np.array(tokens.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    pieces = packing.pack_documents(documents, file, length=64).toPandas()
    whole = {}
    for p in pieces.sort_values("start").itertuples():
        if p.doc_id == p.doc_id and p.doc_id != 21:
            assert len(whole.get(p.doc_id, b"")) == 4 * p.start
            whole[p.doc_id] = whole.get(p.doc_id, b"") + p.ids
    end = np.array([1], "<u4").tobytes()
    assert whole == {r.doc_id: tokens(r.text) + end for r in documents.collect() if r.doc_id is not None and r.doc_id != 21}
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        size = int(sequence["length"].sum())
        assert (sequence["offset"].to_numpy() == np.cumsum([0, *sequence["length"][:-1]])).all()
        assert size <= 64 and size & size - 1 == 0
    assert packing.pack_documents(documents.limit(0), file).count() == 0


def test_plain_words_go_straight_to_the_model(tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = packing.WordTokens(file)
    whole, text = tokens.tokenizer, "Große straßenfest, AÑOS élève&&& unheard\nofword"
    expected = np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    marks = {mark: tokens.memo[mark] for mark in (",", "&&&")}
    tokens.memo.clear()
    tokens.memo.update(marks)
    tokens.tokenizer = SimpleNamespace(model=whole.model)  # cannot encode
    assert tokens(text) == expected
    whole.add_tokens(["heard"])  # now a word of letters may hold a token that the model does not know
    whole.save(str(tmp_path / "added.json"))
    added = packing.WordTokens(str(tmp_path / "added.json"))
    assert added(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes() != expected


def test_preferences_share_their_first_turns(spark):
    # Invented turns.
    rows = [(1, c, 0, "user", "hi") for c in (True, False)] + [
        (1, True, 1, "assistant", "good<|im_end|>"), (1, False, 1, "assistant", "bad"), (1, True, 1, "assistant", "good<|im_end|>"),
        (2, True, 0, "user", "a"), (2, False, 0, "user", "a"), (3, True, 0, None, None), (None, None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "pair_id long, chosen boolean, turn long, role string, text string")
    found = {r.pair_id: r for r in chat.format_preferences(turns).collect()}
    assert found[1].prompt == "<|im_start|>user\nhi<|im_end|>\n"
    assert [tuple(s) for s in found[1].chosen] == [("<|im_start|>assistant\n", False), ("good<| im_end |><|im_end|>\n", True)]
    assert [tuple(s) for s in found[1].rejected] == [("<|im_start|>assistant\n", False), ("bad<|im_end|>\n", True)]
    assert found[2].chosen == [] and found[2].rejected == [] and found[2].prompt_turns == 1
    assert found[3].prompt == "" and [s.trained for s in found[3].chosen] == [False, False] and found[3].rejected == []
    assert found[None].prompt_turns == 0


def test_main_text_without_boilerplate(spark):
    page = ('<html><head><title>t</title><script>"</p>"</script></head><body><nav>menu</nav><div class="top-ad">buy</div>'
            '<article><h1>Head &amp; line</h1><p>A  <b>bold</b>\n word{}<br>more<p>Next<ul><li>1<li>2</ul>'
            '<div class="comments"><p>first!</div></article><footer>f</footer>')
    want = "Head & line\n\nA bold word{} more\n\nNext\n\n1\n\n2"
    sites = [(k, "http://h.example/", f"<div id='strip'>Same words</div><div><p>Text number {k}</p></div>") for k in range(8)]
    rows = [(100, "http://a.example/1", page.format("")), (101, None, page.format("&lt;")), (102, "odd", None), (103, "", "<")]
    found = {r.page_id: r for r in extraction.extract_main_text(
        spark.createDataFrame(rows + sites, "page_id long, url string, html string").withColumn("text", F.lit("old"))).collect()}
    assert found[100].text == want.format("") and found[101].text == want.format("<")
    assert found[102].text == "" and found[102].n_chars == 0
    assert [found[k].text for k in range(8)] == [f"Text number {k}" for k in range(8)]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<article><div><h1>{0}</h1>" + "".join(f"<p>{{0}} {k}</p>" for k in range(9)) + "<p>x</p>" * 9 + "</div></article>"
    rows = [(k, f"http://h.example/{k}", page.format("copy" if k < 300 else f"page {k}")) for k in range(303)]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    for r in found:
        title = "copy" if r.page_id < 300 else f"page {r.page_id}"
        assert r.text.split("\n\n") == [title, *(f"{title} {k}" for k in range(9)), *["x"] * 9]


def test_repeated_lines_leave_articles_and_plain_pages(spark):
    notice = "<p>Read more every week</p>"
    rows = [(k, "http://a.example/", f"<article><h1>Title {k}</h1><p>Text {k}</p>{notice}</article>") for k in range(20)]
    rows += [(k, "http://b.example/", f"<div><p>Text {k}</p></div><div><ul><li>Link {k % 3}<li>Link {3 + k % 2}</ul></div>")
             for k in range(20, 60)]
    edited = "<article>" + "".join(f"<p>Part {k}</p>" for k in range(9)) + "<p>Edit {}</p></article>"
    rows += [(k, "http://c.example/", edited.format(k)) for k in range(60, 80)]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    want = [lambda k: f"Title {k}\n\nText {k}", lambda k: f"Text {k}",
            lambda k: "\n\n".join([*(f"Part {n}" for n in range(9)), f"Edit {k}"])]
    assert all(r.text == want[(r.page_id >= 20) + (r.page_id >= 60)](r.page_id) for r in found)


def test_pipeline_on_odd_documents(spark, documents, tmp_path):
    folder = str(tmp_path)
    docs = documents.drop("score", "fp")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic").write.parquet(f"{folder}/labels.parquet")
    docs.filter("doc_id = 14").selectExpr("doc_id AS item_id", "text").write.parquet(f"{folder}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns
        assert stage(spark, docs.limit(0), folder).count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert json.loads(packed.schema.json())["fields"][0]["name"] == "doc_id"
    kept = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert 14 not in kept and 0 in kept and 7 * 30 not in kept


def test_odd_attributes_and_names_lose_no_text():
    html = ("<article><h2 class=article-header>Head</h2><p title=it's>He didn't go</p><p class='related-work'>Work = \"x\"</p>"
            "<p class=ad>Buy</p><p data-x='a>b' title=\"c'd\">End</p></article>")
    assert extraction.main_text(html) == "Head\n\nHe didn't go\n\nWork = \"x\"\n\nEnd"


def test_adverts_within_a_block_go_and_the_text_around_them_stays():
    html = ("<article><p>One <span class=ad>Buy <span>this</span> now</span> two <b class=lead>three</b></p>"
            "<p>Four <a class='x sponsored' href=/>Sale <b class=ad>!</a> five <i class=ad>never closed</p><p>Six</p>"
            "<p>Seven </b></span>eight</p></article>")
    assert extraction.main_text(html) == "One two three\n\nFour five\n\nSix\n\nSeven eight"
