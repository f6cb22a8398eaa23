import hashlib
import sys
from types import SimpleNamespace

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from vectorloom import HashingEncoder, SentenceModel
from vectorloom.encoders import get_encoder


def reference_hash_embedding(text, dimension):
    counts = np.zeros(dimension)
    for word in regex.findall(r"[\p{L}\p{N}]+", text.lower())[:256]:
        word_hash = int(hashlib.md5(word.encode()).hexdigest()[:8], 16)
        counts[word_hash % dimension] += 1 if word_hash < 2**31 else -1
    return (counts / (np.linalg.norm(counts) or 1)).astype(np.float32)


any_text = st.text(st.characters(exclude_categories=["Cs", "Cn"])) | st.text(
    st.characters(max_codepoint=127)
)


@given(st.lists(any_text, min_size=1, max_size=5), st.sampled_from([1, 7, 384]))
def test_hashing_encoder_matches_reference(texts, dimension):
    expected = [reference_hash_embedding(text, dimension) for text in texts]
    np.testing.assert_array_equal(HashingEncoder(dimension).encode(texts), expected)


@pytest.mark.parametrize("stem", ["w", "é"])
def test_hashing_encoder_truncates_to_256_words(stem):
    words = [f"{stem}{i}" for i in range(300)]
    below_limit, at_limit, above_limit = HashingEncoder().encode(
        [" ".join(words[:count]) for count in (255, 256, 300)]
    )
    assert (at_limit == above_limit).all() and not (below_limit == at_limit).all()


def test_resolves_encoder_by_name():
    assert get_encoder("hash-128") == HashingEncoder(128)
    assert get_encoder("some-model", 768) == SentenceModel("some-model", 768)


def test_missing_model_library_raises_instead_of_falling_back(monkeypatch):
    monkeypatch.setitem(sys.modules, "sentence_transformers", None)
    with pytest.raises(ImportError, match="sentence-transformers"):
        SentenceModel("absent-model").load()


def test_pretrained_model_loads_once_and_validates_dimension(monkeypatch):
    loaded_models = []

    def fake_load(name):
        loaded_models.append(name)
        return SimpleNamespace(
            get_sentence_embedding_dimension=lambda: 2,
            encode=lambda texts, **_: [[1, 2]] * len(texts),
        )

    monkeypatch.setitem(
        sys.modules,
        "sentence_transformers",
        SimpleNamespace(SentenceTransformer=fake_load),
    )
    model = SentenceModel("tiny-model", 2)
    model.load()
    assert model.encode(["a", "b"]) == [[1, 2], [1, 2]]
    assert loaded_models == ["tiny-model"]
    with pytest.raises(ValueError, match="2 dimensions, not 384"):
        SentenceModel("tiny-model").load()
