import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tenantry.llm.batches import iter_slices
from tenantry.llm.words import LOWER_CASE, Words, shingle_sets, window_hashes
from tests.llm import brute_force

PIECES = ["a", "B", "b", "é", "😀", "\x00", "abcdefgh", " ", " ", "\n", "\v", "\u00a0"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(PIECES), max_size=40).map("".join), max_size=6
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_words_are_split_joined_and_hashed_using_all_bytes(texts):
    words = Words(pa.array(["cut off", *texts], pa.string()).slice(1))
    expected = [brute_force.words(text) for text in texts]
    assert words.joined().to_pylist() == [" ".join(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    hashes = words.hashes().tolist()
    assert (
        len(set(all_words))
        == len(set(hashes))
        == len(set(zip(all_words, hashes, strict=True)))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    shingles, offsets = shingle_sets(Words(pa.array(texts, pa.string()), LOWER_CASE), 5)
    hashed = [
        set(shingles[start:end].tolist())
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]
    expected = [brute_force.shingle_set(text) for text in texts]
    assert np.diff(offsets).tolist() == [len(doc_shingles) for doc_shingles in expected]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_windows_of_different_widths_have_different_hashes():
    hashes = Words(pa.array(["a " * 20])).hashes()
    assert len({window_hashes(hashes, width)[0] for width in range(1, 14)}) == 13


def test_slices_preserve_text_boundaries_and_order():
    texts = pa.array(["aaa", None, "bb", "c" * 20, "", "d"])
    assert [batch.to_pylist() for batch in iter_slices(texts, 4)] == [
        ["aaa", None, "bb"],
        ["c" * 20],
        ["", "d"],
    ]
    assert not list(iter_slices(texts.slice(0, 0)))
