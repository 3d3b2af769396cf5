"""Text operators against brute force, round trips and held-out accuracy, on small rows with odd ones among them."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tastemap.llm import (
    chunked_bpe, contamination, html_text, language_id, personal_data, repetition, secrets, simhash, token_counts, token_files,
)
from tastemap.llm.secret_model import SecretModel, view
from tastemap.llm.wavelet import WaveletMatrix

FIELDS = "doc_id long, text string, n_tokens string, row string"
PIECES = ["a", "The", " ", " ", "  ", "\n", "\t", "\x1c", "\xa0", "é", "ß", "中", "<|endoftext|>", "12", "!", "'s", "#", "in ", "the "]


def table(spark, texts):
    """Documents with columns whose names clash with those of the operators."""
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], FIELDS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    choose = random.Random(3)
    found = ["".join(choose.choices(PIECES, k=choose.randint(0, 60))) for _ in range(150)]
    return [None, "", " \n ", "word", "word", "many words in one line " * 2000, "x" * 9000, *found, *found[:5]]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def encoded(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)], tokenizer


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_the_library(spark, texts):
    expected, tokenizer = encoded("word_bpe_49k.json", texts)
    got = by_id(chunked_bpe.round_trip_digests(table(spark, texts), path("word_bpe_49k.json")))
    for i, ids in enumerate(expected):
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert got[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_counts_equal_the_library(spark, texts):
    expected, _ = encoded("byte_bpe_50k.json", texts)
    got = by_id(token_counts.count_tokens(table(spark, texts), path("byte_bpe_50k.json")))
    assert [got[i]["n_tokens"] for i in range(len(texts))] == [len(ids) for ids in expected]
    assert got[0]["n_bytes"] == 0 and got[5]["over_limit"]


@pytest.mark.parametrize("shard_tokens", [50, 1 << 20])
def test_token_files_read_back(spark, scratch, texts, shard_tokens):
    expected, _ = encoded("byte_bpe_50k.json", texts)
    token_files.write_token_files(table(spark, texts), f"{scratch}/t", path("byte_bpe_50k.json"), shard_tokens=shard_tokens)
    got, start = by_id(token_files.document_checksums(token_files.read_shards(spark, f"{scratch}/t"))), 0
    for i, ids in enumerate(expected):
        data = np.array([*ids, 0], "<u4").tobytes()
        assert tuple(got[i])[1:] == (start, len(ids) + 1, zlib.crc32(data))
        start += len(ids) + 1


def test_wavelet_matrix_reads_counts_and_locates():
    ids = np.random.default_rng(1).integers(0, 700, 3000).astype(np.uint32)
    matrix = WaveletMatrix.from_bytes(3000, *WaveletMatrix.build(ids, 10).to_bytes())
    assert (matrix.ids() == ids).all() and [matrix.access(i) for i in range(50)] == ids[:50].tolist()
    token = int(ids[7])
    assert matrix.count(token, 5, 2000) == (ids[5:2000] == token).sum()
    assert [matrix.locate(token, i) for i in range(matrix.count(token))] == np.flatnonzero(ids == token).tolist()


def brute_repetition(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often, seen, lines = collections.Counter(windows), set(), 0
    for line in text.split("\n"):
        if line.split(" ") and re.search(r"[^\x20\x09-\x0D]", line):
            lines += line in seen
            seen.add(line)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), lines, len(repeated)


def test_repetition_equals_brute_force(spark, texts):
    docs = table(spark, texts)
    got = by_id(repetition.repetition_report(docs))
    assert [tuple(got[i])[1:6] for i in range(len(texts))] == [brute_repetition(t or "") for t in texts]
    kept = {i for i, r in got.items() if r["kept"]}
    assert {r["doc_id"] for r in repetition.keep_good(docs).collect()} == kept


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64)) if hashes else 0


def test_near_duplicates_equal_brute_force(spark, texts):
    words = [f"w{i}" for i in range(400)]
    near = [" ".join([*words[:i], "changed", *words[i:]]) for i in range(0, 400, 20)]
    texts = [*texts, *near]
    prints = [brute_fingerprint(t) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = by_id(simhash.near_duplicates(table(spark, texts)))
    assert [got[i]["fingerprint"] % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == root


def test_contamination_finds_whole_windows_only(spark):
    item = [f"q{i}" for i in range(14)]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, "Short one"), (3, "?!"), (None, None), (1, " ".join(item))], "item_id long, text string")
    docs = table(spark, ["x " + ", ".join(item[2:13]).upper() + " y", " ".join(item[:9]), "a short ONE short one", None, "", " ".join([*item[:5], "z", *item[5:]])])
    got = {i: (r["n_words"], r["n_hit"], r["items"]) for i, r in by_id(contamination.contamination(docs, bench)).items()}
    assert got == {0: (13, 11, ["1"]), 1: (9, 0, []), 2: (5, 4, ["2"]), 3: (0, 0, []), 4: (0, 0, []), 5: (15, 0, [])}
    near = by_id(contamination.contamination(docs, bench, slack=1))
    assert near[5]["items"] == ["1"]


def test_personal_data_by_form_and_context(spark):
    # Made-up addresses and numbers.
    known = [f"write to user{i}@mail.example.org now" for i in range(60)]
    docs = table(spark, [*known, "write to nobody(at)12345.example now", "card 4111-1111 1111 1111, 4111111111111112", "10.0.0.256 and 010.0.0.1", "call +1 (222) 555-0100.", None, ""])
    got = by_id(personal_data.report(docs))
    assert got[0]["spans"] == "email:9:31" and got[60]["spans"] == "email:9:32" and got[60]["n_email"] == 0
    assert [got[i]["spans"] for i in range(61, 66)] == ["card:5:24", "ip:15:24", "phone:5:22", "", ""]
    cleaned = by_id(personal_data.redact(docs))
    assert cleaned[3]["text"] == "write to [EMAIL] now" and cleaned[63]["text"] == "call [PHONE]." and cleaned[64]["text"] is None


def test_personal_data_in_several_digit_groups(spark):
    # Made-up numbers.
    known = [f"call +1 222 555 {1000 + i} now" for i in range(60)]
    docs = table(spark, [*known, "call (555) 123-4567 now", "call 55 12 34.", "call 54321 10.0.0.1 now"])
    got = by_id(personal_data.report(docs))
    assert [got[i]["spans"] for i in (0, 60, 61, 62)] == ["phone:5:20", "phone:5:19", "phone:5:13", "phone:5:10,ip:11:19"]


def test_stages_tell_rows_with_equal_or_null_ids_apart(spark, scratch):
    # Made-up passages and an invented address.
    choose = random.Random(8)
    story = lambda: " ".join("".join(choose.choices("abcdefgh", k=6)) for _ in range(60))
    copied, other, leaked, private = story(), story(), story(), "write to someone@mail.example.org now"
    docs = spark.createDataFrame([(1, copied), (1, copied), (1, other), (None, copied), (None, leaked), (None, private), (2, private + " please")], "doc_id long, text string")
    rows = lambda df: sorted((r["doc_id"] or 0, r["text"]) for r in df.collect())
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.where(F.col("text").isin(copied, other, leaked)), scratch)
    assert rows(kept) == sorted([(1, copied), (1, other), (0, leaked)])
    spark.createDataFrame([(7, leaked)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, docs, scratch)
    assert rows(clean) == rows(docs.where(F.col("text") != leaked))
    redacted = corpus_pipeline.redact_personal_data(spark, docs.where(F.col("text").contains("@")), scratch)
    assert rows(redacted) == [(0, "write to [EMAIL] now"), (2, "write to [EMAIL] now please")]


def test_secrets_by_rules_and_model(spark):
    # Made-up credentials.
    choose = random.Random(4)
    secret = lambda: "".join(choose.choices("0123456789abcdef", k=40))
    texts = [f'set token = "{secret()}" here' if i % 2 else f"see page-{i}-of-the-manual-2 now" for i in range(400)]
    docs = table(spark, [*texts, "AKIA" + "B7" * 8, None, "Password: short"])
    got = by_id(secrets.scan(docs, secrets.train_model(docs)))
    assert got[1]["spans"] == "assign:4:53,hex:13:53" and got[0]["spans"] == ""
    assert got[400]["n_access"] == 1 and got[401]["spans"] == "" and got[402]["n_assign"] == 0
    assert secrets.train_model(table(spark, [None, ""])) is None


def test_secret_threshold_keeps_the_recall():
    # Made-up strings; half of those that are no secrets look like one.
    choose = random.Random(6)
    word = lambda letters: "".join(choose.choices(letters, k=20))
    labels = np.array([i % 2 for i in range(400)], np.float32)
    views = np.stack([view("", word("0123456789abcdef" if i % 4 else "xyz"), "") for i in range(400)])
    model = SecretModel()
    model.fit(views, labels)
    model.calibrate(views, labels, 0.98)
    assert (model.chances(views)[labels > 0] >= model.threshold).mean() >= 0.98


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = language_id.in_held_out_fold(F.col("doc_id"))
    profiles = language_id.learn_profiles(docs.where(~held_out))
    found = language_id.identify(docs.where(held_out), profiles).join(docs, "doc_id")
    right, total = found.agg(F.count_if(F.col("lang_pred") == F.col("lang")), F.count("*")).first()
    assert right > 0.97 * total
    odd = by_id(language_id.identify(table(spark, [None, "", "12 !"]), profiles))
    assert {r["lang_pred"] for r in odd.values()} == {"und"}


def test_main_text_without_page_furniture(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><p>Site name</p></header>
    <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies and would like you to accept them.</div>
    <div class="story"><h1>Head &amp; line</h1><p>First   paragraph with
    a <a href="x">link</a>.<p>Second paragraph.<div class="ad">Buy now!</div><script>var a = "<p>no</p>";</script><p>Third.</div>
    <div id="comments"><p>A long and angry comment by a reader of this page.</p></div><footer>Imprint</footer></body></html>"""
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "<p"), (4, "u", "<nav>x</nav>")], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_pages(pages).collect()}
    assert got[1] == "Head & line\nFirst paragraph with a link.\nSecond paragraph.\nThird."
    assert got[2] == got[4] == ""


def test_main_text_outside_article_tags():
    story = [f"Paragraph {i} of the story, which stands in a plain element of the page." * 3 for i in range(6)]
    cards = "".join(f"<article><a href='/{i}'>Other story {i}</a><p>Read on.</p></article>" for i in range(3))
    page = f"<div>{''.join(f'<p>{p}</p>' for p in story)}</div><nav>{'<p>Menu</p>' * 4}</nav>{cards}"
    assert html_text.main_text(page) == "\n".join(story)


@pytest.mark.parametrize("tag", ["<svg class='icon'/>", "<math/>", "<button class='menu'>", "<select>", "<svg><svg><text>no</text></svg><text>no</text></svg>"])
def test_main_text_behind_embedded_elements(tag):
    page = f"<article><p>First paragraph.</p>{tag}<p>Second paragraph.</p></article><nav><button>no</button><svg>no</svg></nav>"
    assert html_text.main_text(page) == "First paragraph.\nSecond paragraph."


@pytest.mark.parametrize("name", ["elementor-widget-theme-post-content", "widget", "social-history", "form", "comments-open"])
def test_main_text_under_doubtful_names(name):
    story = [f"Paragraph {i} of a story with enough text to be one." for i in range(6)]
    text = "".join(f"<p>{p}</p>" for p in story)
    share = "<div class='share'>Share this</div>"
    for page in (f"<div class='{name}'><article>{text}</article></div>", f"<article><div class='{name}'>{text}</div></article>", f"<article>{text}{share}<p>End.</p></article>"):
        assert html_text.main_text(page).removesuffix("\nEnd.") == "\n".join(story)


def test_empty_tables(spark):
    docs = table(spark, ["x"]).where("false")
    bench = spark.createDataFrame([], "item_id long, text string")
    for found in (
        simhash.near_duplicates(docs), contamination.contamination(docs, bench), personal_data.report(docs), personal_data.redact(docs),
        repetition.repetition_report(docs), secrets.scan(docs, secrets.train_model(docs)),
        language_id.identify(docs, language_id.learn_profiles(docs.withColumn("lang", F.lit("en")))),
    ):
        assert found.count() == 0
