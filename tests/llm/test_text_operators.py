"""Text operators against brute force, exact round trips and held-out labels, on made-up rows."""

from __future__ import annotations

import glob
import gzip
import hashlib
import json
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketlens.llm.bpe import BpeTokenizer, decode_documents, encode_documents
from basketlens.llm.exact_dedup import copy_groups, drop_copies
from basketlens.llm.main_text import extract_main_text, main_text
from basketlens.llm.quality import quality_report
from basketlens.llm.queries import encode_corpus
from basketlens.llm.source_mix import mix_sources, mixed_rows
from basketlens.llm.toxicity import FuzzyLexicon, drop_toxic, learn_terms, toxicity_report
from basketlens.llm.training_order import _encoding, read_slots, training_slots, write_training_shards
from basketlens.llm.warc import read_archives, write_archives

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
TEXTS = [
    None, "", " \n\t", "Hello  world's end", "aaa aaaa aaaaaaaaa", "ΟΔΥΣΣΕΥΣ İstanbul é ﬁ ½", "<|endoftext|> hi<|startoftext|>",
    "日本語 🎉🎉 a\x00b\x1fc", "ab" * 4000, "<|ENDOFTEXT|> a <|EndOfText|><|endoftext|>A", "it's they'LL '''re 123", "same", "same", "x\x85y ​z",
]


def table(spark, texts):
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string")


def test_bpe_equals_the_reference_library(spark):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    with open(VOCABULARY, encoding="utf-8") as f:
        own = BpeTokenizer(json.load(f))
    got = {r.doc_id: r for r in encode_corpus(table(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert own.encode(text or "") == ids and own.decode(ids) == decoded
        assert got[i].ids == ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), decoded)]
        assert [got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256] == [len(ids), *digests]


def test_ids_decode_alike_in_a_step_of_their_own(spark):
    docs = table(spark, [*TEXTS, *TEXTS[:3]])
    both = encode_documents(docs, VOCABULARY, decode=True)
    again = decode_documents(both, VOCABULARY)
    assert sorted(map(str, again.collect())) == sorted(map(str, both.collect()))
    assert encode_corpus(docs.limit(0)).count() == 0


def test_one_row_of_equal_texts_stays(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "b"), (5, "a ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.id), str(r.keep_id), r.group_size, r.kept) for r in copy_groups(docs).collect())
    assert got == [("1", "2", 3, False), ("2", "2", 3, False), ("2", "2", 3, True), ("3", "4", 2, False), ("4", "4", 2, True),
                   ("5", "5", 1, True), ("None", "None", 1, True)]
    assert sorted(str(r.doc_id) for r in drop_copies(docs).collect()) == ["2", "4", "5", "None"]
    assert copy_groups(docs.limit(0)).count() == 0


def test_texts_with_colliding_digests_stay_apart(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(["a", "b", "a", "c", "b"])], "doc_id long, text string")
    got = {r.id: (r.keep_id, r.group_size, r.kept) for r in copy_groups(docs, digest=lambda t: F.lit("same")).collect()}
    assert got == {0: (2, 2, False), 1: (4, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (4, 2, True)}


def test_mix_meets_its_budgets(spark):
    draw = random.Random(0)
    rows = [(i, " w" * draw.randrange(60), s) for i, s in enumerate("a" * 300 + "b" * 20 + "c" * 100)] + [(999, "x y", None), (998, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    sizes = {i: len((t or "").split()) for i, t, _ in rows}
    assert {r.id: r.size for r in got} == sizes
    targets = {r.source: r.target for r in got}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 0.5 and all(0 <= r.taken <= 3 * r.size for r in own)
        assert target <= 3 * own[0].source_size
    mixed = mixed_rows(docs).collect()
    assert sum(len(r.text.split()) for r in mixed) == sum(r.taken for r in got)
    assert mix_sources(docs.limit(0)).count() == 0


def test_training_shards_round_trip(spark, tmp_dir):
    length, rows = 16, 8
    docs = table(spark, [t * 5 if t else t for t in TEXTS]).repartition(3)
    index = write_training_shards(docs, f"{tmp_dir}/s", RANKS, length=length, shard_rows=rows, key=7).collect()
    shards = {int(p.split("shard=")[1].split("/")[0]): open(p, "rb").read() for p in glob.glob(f"{tmp_dir}/s/shard=*/part-*")}
    assert all(len(read_slots(s, length)) == rows for k, s in shards.items() if k < max(shards))
    with open(RANKS, encoding="ascii") as f:
        encoding = _encoding(f.read())
    assert sorted(r.doc_id for r in index) == list(range(len(TEXTS)))
    for r in index:
        tokens = encoding.encode_ordinary((TEXTS[r.doc_id] or "") * 5)
        assert r.n_tokens == len(tokens)
        stored = np.frombuffer(shards[r.shard][r.position :][: 2 * length], np.uint16)[r.at :]
        assert stored.tolist()[: len(tokens)] == tokens[: len(stored)]
    for size in (1, 2, 5, 1000):
        assert sorted(training_slots(np.arange(size), size, 3)) == list(range(size))


def test_archives_round_trip(spark, tmp_dir):
    long, other = "<p>é\r\n\r\nWARC/1.1\r\n" * 100, "y" * 1000
    pages = [(1, "http://a", long), (2, "http://b\r\nX: y", long), (3, None, other), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", long)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_dir}/w")
    got = {r.page_id: r for r in read_archives(spark, f"{tmp_dir}/w").collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 7) if i in (1, 2) else ("response", None))
    written = b"".join(gzip.open(p).read() for p in glob.glob(f"{tmp_dir}/w/*.gz"))
    assert written.count(long.encode()) == 1


def test_main_text_without_its_surroundings(spark):
    story = "<h1>Title &amp; more</h1><p>First,  long\n paragraph, with <a href=x>a link</a> and <b>bold</b>.<p>Second one, short.<ul><li>Item</ul>"
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><header>Top</header><nav><a href=/>Home</a></nav>"
        f"<div class='cookie-notice'>We use cookies, many, many.</div><div id=main><article>{story}</article></div>"
        "<aside>Side, side, side</aside><section class=comments><p>A reader, writing, a lot, here.</p></section>"
        "<form><p>Sign up</p></form><footer>&copy; us</footer></body></html>"
    )
    want = "Title & more First, long paragraph, with a link and bold. Second one, short. Item"
    assert main_text(page) == want
    rows = [(1, "u", page), (2, None, None), (3, "u", "plain, text &lt;"), (4, "u", "<p>" * 3000 + "deep"), (5, "u", "<a <b")]
    got = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == (want, len(want)) and got[2] == ("", 0) and got[3][0] == "plain, text <" and got[4][0] == "deep"


def test_plain_boxes_around_the_text_go():
    # Made-up page without an article element or any names.
    story = "".join(f"<p>Paragraph {i} of the story, which goes on for a while, as such paragraphs often tend to do.</p>" for i in range(4))
    short = "<div><h2>Later</h2><p>A short section of the same story, still long enough to read like a part of it.</p></div>"
    page = (
        "<body><div>Home News Sport</div><div><a href=/a>One</a> <a href=/b>Two</a></div>"
        f"<div><h1>Title</h1><div>{story}</div>{short}</div><div>Win a prize today!</div><div>About us Terms</div></body>"
    )
    text = main_text(page)
    assert text.startswith("Title Paragraph 0") and text.endswith("a part of it.")


def test_names_are_read_word_by_word():
    chess = "<div class='promotion'><p>A pawn that reaches the last rank is promoted, most often to a queen, sometimes to a knight.</p></div>"
    assert "pawn" in main_text(f"<article><p>{'Chess, as it is played. ' * 9}</p>{chess}</article>")
    start = time.perf_counter()
    main_text(f"<div class='{'-'.join(['nav'] * 40)}!'>a</div>" + "<div>" * 8000 + "<p>deep" * 2000)
    assert time.perf_counter() - start < 3



@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_short_sections_beside_a_long_one_stay(tag):
    """A made-up page with one section of twenty paragraphs and four of two."""
    paragraph = "Some words, and some more, " + "of plain text " * 9
    section = lambda name, n: f"<section><h2>{name}</h2>{f'<p>{paragraph}</p>' * n}</section>"
    story = "<h1>Title</h1>" + section("Long", 20) + "".join(section(f"Short {i}", 2) for i in range(4))
    text = main_text(f"<body><nav><a href=/>Home</a></nav><{tag}>{story}</{tag}><footer>Us</footer></body>")
    assert text.split() == re.sub("<[^>]*>", " ", story).split()


@pytest.mark.parametrize("name", ["content has-sidebar", "with-sidebar", "sidebar", "page search", "related-work"])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_no_name_cuts_the_article(name, tag):
    """Made-up pages whose wrapper is named like a part beside the article."""
    story = "<p>The story, told at length, in plain words.</p>" * 5
    beside = "<div class='site-footer'><p>Our address, and more.</p></div><div id=comment-list><article>I agree, fully.</article></div>"
    text = main_text(f"<body><div class='{name}'><{tag}>{story}</{tag}></div>{beside}</body>")
    assert text == " ".join(["The story, told at length, in plain words."] * 5)


def test_lexicon_accepts_words_within_one_edit():
    lexicon = FuzzyLexicon(["abcdef", "xyz"])
    near = {"abcdef": 0, "abcdf": 1, "abxdef": 1, "abcdefg": 1, "bcdef": 1, "xyz": 0}
    assert {w: lexicon.edits(w) for w in near} == near
    assert [lexicon.edits(w) for w in ("abdcef", "xy", "xyzz", "", "abcd")] == [None] * 5


def labelled_texts(spark, toxic_tenths=2):
    """Made-up documents: some hold invented insults, some are shouted."""
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghilmnoprstu") for _ in range(draw.randrange(2, 9)))
    docs, labels = [], []
    for i in range(900):
        words = [word() for _ in range(draw.randrange(20, 200))]
        toxic, good = i % 10 in (0, 5, 1, 6, 2, 7, 3, 8)[:toxic_tenths], i % 4 > 0
        if toxic:
            for _ in range(3):
                words[draw.randrange(len(words))] = draw.choice(["zwirkok", "zwarpax", "qwoozle"])
        text = " ".join(words)
        docs.append((i, text if good else text.upper() + "!!"))
        labels.append((i, int(good), int(toxic)))
    docs += [(5000, None), (5001, ""), (None, "text")]
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize(("report", "label"), [(toxicity_report, "toxic"), (quality_report, "quality")])
def test_scores_hold_on_unseen_labels(spark, report, label):
    docs, labels = labelled_texts(spark)
    scored = report(docs, labels)
    assert scored.count() == 903 and scored.where("score is null or score < 0 or score > 1").count() == 0
    unseen = scored.where("held_out").join(labels, "doc_id")
    assert unseen.where(F.col(label) == F.col("predicted")).count() >= 0.97 * unseen.count() > 0


def test_toxic_documents_go_and_others_stay(spark):
    docs, labels = labelled_texts(spark)
    kept = {r.doc_id for r in drop_toxic(docs, labels).collect()}
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert {5000, 5001, None} <= kept and len(kept & toxic) <= 3 and len(kept) >= 720


def test_documents_with_a_shared_link_all_count(spark):
    """Made-up documents that share their longest word; forty near copies of one text count once."""
    docs, _ = labelled_texts(spark)
    link = "https://example.org/a/long/address/in/every/footer"
    rows = [(r.doc_id, f"{r.text.lower()} {link}", int(r.doc_id % 5 == 0)) for r in docs.where("doc_id < 900").collect()]
    copied = " ".join(f"copied{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))
    rows += [(1000 + i, f"{copied} {i}", 1) for i in range(40)]
    terms = learn_terms(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    assert terms == ["qwoozle", "zwarpax", "zwirkok"]


@pytest.mark.parametrize("toxic_tenths", [5, 8])
def test_balanced_and_mostly_toxic_labels_still_tell_texts_apart(spark, toxic_tenths):
    docs, labels = labelled_texts(spark, toxic_tenths)
    kept = drop_toxic(docs, labels).join(labels, "doc_id").groupBy("toxic").count().collect()
    kept = {r.toxic: r["count"] for r in kept}
    assert kept.get(1, 0) <= 9 * toxic_tenths and kept.get(0, 0) >= 0.97 * 90 * (10 - toxic_tenths)
