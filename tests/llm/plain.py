"""Naive single-machine reference implementations of the operators. Corpora are `(doc_id, text)` rows."""

import hashlib
import re
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

from tokenizers import Tokenizer


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def token_ids(vocabulary, rows, *suffix_ids):
    texts = [text or "" for _, text in rows]
    encodings = Tokenizer.from_str(vocabulary.definition).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, *suffix_ids] for encoding in encodings]


def distinct(rows):
    return {(doc_id, text or "") for doc_id, text in rows}


def remove_repeated_spans(rows, window):
    """Yield `(doc_id, byte length, removed spans, kept bytes)` for each row."""
    texts = [text.encode() for _, text in distinct(rows)]
    window_counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    for doc_id, text in rows:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if window_counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        yield doc_id, len(data), spans, bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )


def without_common_lines(rows, min_chars=40, min_documents=5):
    """Yield `(doc_id, line count, dropped line count, kept text)` for each row."""

    def normalize_line(line):
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in distinct(rows):
        for line_key in {normalize_line(line) for line in text.split("\n")}:
            doc_ids_by_line[line_key].append(doc_id)
    canonical_id_by_line = {
        line_key: max(doc_id for doc_id in doc_ids if doc_id is not None)
        for line_key, doc_ids in doc_ids_by_line.items()
        if len(line_key) >= min_chars and len(doc_ids) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if canonical_id_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


def quality_counts(text):
    """Return `(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)` for a text."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 10 or 100 * n_repeat_words > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def shingles(text):
    tokens = words(ascii_lower(text))
    return frozenset(
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    )


def find_component_roots(edges):
    """Map each node in `edges` to the smallest node in its connected component."""
    components = {}
    for src, dst in edges:
        if src not in components or dst not in components[src]:
            merged = components.get(src, {src}) | components.get(dst, {dst})
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(rows):
    """Return `(doc_id, shingle count, component id, kept flag)` for each row, using all-pairs Jaccard similarity."""
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    roots = find_component_roots(
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(candidates, 2)
        if 4 * min(len(left_set), len(right_set))
        >= 3 * max(len(left_set), len(right_set))
        and 7 * len(left_set & right_set) >= 3 * (len(left_set) + len(right_set))
    )
    return [
        (
            doc_id,
            len(shingle_set),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingle_set in doc_shingles
    ]
