"""Tests that token counts match the ``tokenizers`` library."""

import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from oddsmith.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import documents, with_conflicting_columns

EDGE_CASE_TEXTS = [
    "It's 2024, we'LL see...   aaaaaaaaaaaaaaaaa !!!!!!!",
    "<|endoftext|>a<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext|",
    "ΟΔΟΣ ΟΔΟΣ. İstanbul ǅ ẞ ﬁn Å",
    "".join(map(chr, [0x65, 0x301, 0x323, 0x20, 0x1100, 0x1161, 0x11A8])),
    "".join(map(chr, [0x61, 0xA0, 0x85, 0x1C, 0, 0x61])),
    "漢字かな交じり文 👩‍👩‍👧 ½ ² ٣ \r\n\t",
    "ab" * 5000,
]


def get_tokenizer_path(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name)


def reference_token_counts(path, texts):
    encodings = Tokenizer.from_file(str(path)).encode_batch(
        texts, add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_tokenizers_library_across_unicode(name):
    rng = random.Random(0)
    code_points = [*range(0xD800), *range(0xE000, 0x20000)]
    texts = EDGE_CASE_TEXTS + [
        "".join(
            rng.choice(
                [chr(rng.choice(code_points)), chr(rng.randrange(0x400)), *"the 's"]
            )
            for _ in range(40)
        )
        for _ in range(1500)
    ]
    counter = TokenCounter(json.loads(get_tokenizer_path(name).read_bytes()))
    assert list(map(counter.count, texts)) == reference_token_counts(
        get_tokenizer_path(name), texts
    )


def test_handles_edge_case_rows_and_long_text(spark):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "long words " * 100_000 + "end",
        *EDGE_CASE_TEXTS,
    ]
    ids = [None, 1, 2, 3, 3, *range(4, len(texts) - 1)]
    docs = with_conflicting_columns(documents(spark, zip(ids, texts)))
    actual = [
        (row.doc_id or 0, *row[1:])
        for row in count_tokens(docs, get_tokenizer_path()).collect()
    ]
    texts[0], ids[0] = "", 0
    byte_counts = [len(text.encode()) for text in texts]
    assert sorted(actual) == list(
        zip(ids, byte_counts, reference_token_counts(get_tokenizer_path(), texts))
    )
    assert count_tokens(documents(spark, {}), get_tokenizer_path()).collect() == []


def test_rejects_unsupported_normalizer():
    definition = json.loads(get_tokenizer_path().read_bytes())
    with pytest.raises(ValueError, match="Unsupported normalizer"):
        TokenCounter(definition | {"normalizer": {"type": "StripAccents"}})
