"""Every unbroken string is a candidate, whole; all credentials here are made up for the tests."""

import random
import string
import time

import pytest
from tastemap.llm import secrets
from tastemap.llm.secrets import Span

WORD_LETTERS = "aeionrst"


def maker(seed):
    choose = random.Random(seed)
    word = lambda: "".join(choose.choices(WORD_LETTERS, k=choose.randint(2, 16)))
    key = lambda letters=string.ascii_letters: "".join(choose.choices(letters, k=32))
    return word, key, lambda n: " ".join(word() for _ in range(n))


def address(word, middle):
    return f"https://{word()}.example.org/{'/'.join(word() for _ in range(8))}?{middle}&{'&'.join(f'{word()}={word()}' for _ in range(8))}"


@pytest.fixture(scope="module")
def model(spark):
    word, key, say = maker(5)
    texts = []
    for _ in range(1500):
        texts += [f"{say(9)} token = {key()} {say(9)}", f"{say(9)} {address(word, f'token={key()}')} {say(9)}"]
        texts += [f"{say(9)} {word()} = {word()}{word()} {say(9)}", f"{say(9)} {address(word, f'{word()}={word()}{word()}')} {say(9)}"]
    return secrets.train_model(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))


def test_letters_only_keys_and_keys_inside_long_addresses(spark, model):
    word, key, say = maker(9)
    hidden = [f"{say(5)} pass = {key()} {say(5)}" for _ in range(40)]
    hidden += [f"{say(5)} pass = {key(string.ascii_letters + '!@$%')} {say(5)}" for _ in range(40)]
    hidden += [f"{say(5)} {address(word, f'pass={key()}')} {say(5)}" for _ in range(40)]
    clean = [f"{say(9)} {address(word, f'pass={word()}{word()}')} {say(9)}" for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(hidden + clean)), "doc_id long, text string")
    found = {r["doc_id"]: "learned" in r["spans"] for r in secrets.scan(docs, model).collect()}
    # The word in front of these keys is new to the network, so only most of each kind are found.
    for begin in (0, 40, 80):
        assert sum(found[i] for i in range(begin, begin + 40)) > 20
    assert sum(found[i] for i in range(120, 240)) <= 12


def test_windows_cover_long_candidates():
    for length in range(12, 400):
        parts = secrets.windows(5, 5 + length)
        assert {i for a, b in parts for i in range(a, b)} == set(range(5, 5 + length))
        assert all(b - a == min(48, length) for a, b in parts)


def test_overlaps_equal_brute_force():
    choose = random.Random(2)
    for _ in range(300):
        places = sorted((a, a + choose.randint(12, 40)) for a in choose.sample(range(300), 12))
        places = [p for i, p in enumerate(places) if not i or places[i - 1][1] <= p[0]]
        spans = sorted(Span(a, 0, a + choose.randint(12, 60)) for a in choose.sample(range(300), 4))
        covered = {i for s in spans for i in range(s.start, s.end)}
        assert secrets.overlapping(places, spans, 1) == [bool(covered & set(range(*p))) for p in places]


def test_a_long_list_of_hashes_takes_no_quadratic_time():
    choose = random.Random(3)
    text = "\n".join("".join(choose.choices("0123456789abcdef", k=40)) for _ in range(50_000))
    begun = time.monotonic()
    assert all(found for _, _, found in secrets.candidates(text, secrets.rule_spans(text)))
    assert time.monotonic() - begun < 20


def test_network_learns_from_every_labelled_view(spark, monkeypatch):
    word, key, say = maker(7)
    texts = [f"{say(3)} token = {key()} {say(3)} {word()}={word()}{word()}-{i}" for i in range(900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned, judged = [], []
    learn, count = secrets._learn, secrets._output_counts
    monkeypatch.setattr(secrets, "PART_VIEWS", 200)
    monkeypatch.setattr(secrets, "FOLDS", 7)
    monkeypatch.setattr(secrets, "_learn", lambda model, views, *more: (learned.append(views), learn(model, views, *more)))
    monkeypatch.setattr(secrets, "_output_counts", lambda model, views: (judged.append(views), count(model, views))[1])
    model = secrets.train_model(docs)
    seen = [bytes(r["view"]) for views in learned + judged for r in views.select("view", "label").distinct().collect()]
    labelled = [bytes(r["view"]) for r in secrets.labelled_findings(docs).distinct().collect()]
    assert len(learned) == 3 and sorted(seen) == sorted(labelled)
    again = secrets.train_model(docs.repartition(5))
    assert again.packed() == model.packed() and again.threshold == model.threshold
