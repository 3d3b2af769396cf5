"""A memo that forgets words gives the same ids as the tokenizer."""

import os
import random

from tokenizers import Tokenizer

from tastemap.llm.word_memo import WordMemo, spaced_words


def test_forgetting_changes_no_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    memo, tokenizer, choose = WordMemo(path, max_words=40), Tokenizer.from_file(path), random.Random(1)
    common = ["the", "and", "of", "é,", ""]
    for _ in range(60):
        texts = [" ".join(choose.choice(common) if choose.random() < 0.6 else f"w{choose.randrange(5000)}" for _ in range(choose.randint(0, 30))) for _ in range(3)]
        ids, sizes = memo.encode([spaced_words(text) for text in texts])
        expected = [encoding.ids for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert ids.tolist() == sum(expected, []) and sizes.tolist() == [len(x) for x in expected]
        assert len(memo.noted) < 40 + 100
    # Common words outlast the rare ones.
    assert "the" in memo.spaced
