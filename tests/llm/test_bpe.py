import hashlib
import json
import struct
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm import queries
from marketlake.llm.bpe import (
    Codec,
    MappedLexicon,
    compile_lexicon,
    get_frequent_words,
    resolve_tokenizer_path,
)
from marketlake.llm.transducer import Transducer
from tests.llm.support import EDGE_CASE_ROWS, sort_rows, documents, read_stored_texts

FRAGMENTS = [
    "'s",
    "'",
    "'LL",
    "<|endoftext|>",
    "<|startoftext|>",
    " ",
    "\n",
    "7",
    "Σ",
    "́",
    "the",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4) | st.text("abAé.!")
).map("".join)


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def library_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return pack_token_ids(ids), tokenizer.decode(ids, skip_special_tokens=False)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request, tmp_path_factory):
    path = resolve_tokenizer_path(request.param)
    lexicon_path = tmp_path_factory.mktemp("bpe") / "lexicon"
    lexicon_path.write_bytes(compile_lexicon(path))
    return MappedLexicon(str(lexicon_path)), Tokenizer.from_file(path)


def assert_matches_library(pair, texts):
    lexicon, tokenizer = pair
    actual = [
        tuple(row.values())
        for row in lexicon.round_trip(pa.array(texts, "str")).to_pylist()
    ]
    assert actual == [library_round_trip(tokenizer, text) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_matches_library_on_arbitrary_text(pair, texts):
    assert_matches_library(pair, texts)


def test_matches_library_on_code_points_through_cyrillic(pair):
    assert_matches_library(
        pair, [f"{c} a{c}b 1{c}2 !{c}? {c}{c}" for c in map(chr, range(0x530))]
    )


def test_matches_library_on_word_lengths_around_matrix_width(pair):
    assert_matches_library(
        pair, [unit * n for unit in ("a", "in", "the", "!", "é") for n in range(1, 70)]
    )


@settings(deadline=None, database=None)
@given(
    lexicon=st.dictionaries(
        st.text("abc", max_size=5), st.lists(st.integers(0, 3), max_size=3)
    ),
    words=st.lists(st.text("abcd", max_size=6)),
)
def test_transducer_accepts_exactly_the_lexicon_words(lexicon, words):
    transducer = Transducer.compile(
        {word.encode(): ids for word, ids in lexicon.items()}
    )
    words = [*words, *lexicon]
    accepted, ids = transducer.translate(pa.array(words, pa.string()))
    assert accepted.tolist() == [word in lexicon for word in words]
    assert ids.to_pylist() == [lexicon[word] for word in words if word in lexicon]


def test_transducer_merges_common_suffixes():
    stems = {b"walk": 1, b"talk": 2, b"balk": 3}
    suffixes = {b"ed": 8, b"ing": 9}
    lexicon = {
        stem + suffix: [stem_id, suffix_id]
        for stem, stem_id in stems.items()
        for suffix, suffix_id in suffixes.items()
    }
    # Expected arcs: three initial letters, "alk", "ed", "ing" and the end-of-word marker.
    assert len(Transducer.compile(lexicon).arcs) == 3 + 3 + 2 + 3 + 1


def test_transducer_arrays_are_read_only_views(pair):
    assert not any(
        array.flags.owndata or array.flags.writeable for array in pair[0].transducer
    )


@pytest.mark.parametrize("lexicon_size", [0, 50])
def test_edge_cases_match_library_regardless_of_lexicon_size(spark, lexicon_size):
    path = resolve_tokenizer_path(queries.TOKENIZER)
    docs = documents(spark, EDGE_CASE_ROWS)
    codec = Codec.compile(spark, path, get_frequent_words(docs, path, lexicon_size))
    encoded = docs.select("doc_id", codec.encode("text").alias("ids"))
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, *library_round_trip(tokenizer, text))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sort_rows(encoded.select("*", codec.decode("ids")).collect()) == sort_rows(
        expected
    )


def test_frequent_words_are_counted_across_documents(spark):
    rows = [(n, f"Common, {'rare' if n == 7 else 'usual'} common") for n in range(40)]
    counts = Counter(common=80, usual=39, rare=1) + Counter({",": 40})
    actual = get_frequent_words(
        documents(spark, rows), resolve_tokenizer_path(queries.TOKENIZER), 3
    )
    assert actual == [word.encode() for word, _ in counts.most_common(3)]


def test_rejects_options_that_change_token_ids(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(queries.TOKENIZER)).read_text(encoding="utf-8")
    )
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="not a plain"):
        compile_lexicon(str(tmp_path / "dropout.json"))


def test_token_digests_match_library_on_sample(spark, sample):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    expected = []
    for doc_id, text in read_stored_texts(sample):
        ids, decoded = library_round_trip(tokenizer, text)
        digests = [
            hashlib.sha256(content).hexdigest() for content in (ids, decoded.encode())
        ]
        expected.append((doc_id, len(ids) // 4, *digests))
    assert sort_rows(queries.token_digests(spark, sample).collect()) == sort_rows(
        expected
    )
