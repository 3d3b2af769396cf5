"""Contexts learned from discovered identifiers; all addresses are made up for the tests."""

from tastemap.llm import personal_data


def test_discovered_strings_lead_to_new_patterns(spark):
    # "mail _" is known from whole addresses. It discovers the short ones, which alone make "reach _" known.
    texts = [f"mail person{i}@mail.example.org" for i in range(300)]
    texts += [f"{before} desk{i}@intern" for i in range(20) for before in ("mail", "reach")]
    texts += ["reach lobby@intern", "see lobby@other"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    _, spans = personal_data.find_personal_data(docs, confidence=0.8)
    rows = personal_data.report(docs)
    assert rows.count() == len(texts)
    assert spans.where("not base").count() == 41


def test_long_neighbouring_words_are_taken_whole(spark):
    left, right = "l" * 100, "r" * 100
    docs = spark.createDataFrame([(1, f"x {left}  a@b.example \n{right} y"), (1, None)], "doc_id long, text string")
    _, strings = personal_data.find_strings(docs)
    assert {(r["left"], r["right"]) for r in strings.collect()} == {(left, right)}
