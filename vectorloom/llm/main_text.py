"""Extract the main content of a web page using shallow text features (based on Kohlschütter et al., 2010).

Each page is flattened into text blocks. A decision tree classifies each block using its word count and link density,
those of its neighbors, the amount of text in its containers, and hints from the enclosing markup.
"""

from collections.abc import Iterable, Iterator
from functools import cache, partial
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vectorloom.llm import batches, decision_tree
from vectorloom.llm.batches import Batches, Columns
from vectorloom.llm.decision_tree import Tree
from vectorloom.llm.documents import text_or_empty
from vectorloom.llm.html_blocks import FEATURES, block_features, extract_text_blocks
from vectorloom.llm.labelled_layouts import generate_labelled_pages
from vectorloom.operators.staging import repartition_if_small

TREE_DEPTH = 13
MIN_LEAF_BLOCKS = 10

# Short blocks need different rules in a marked-up article than on a page of bare `div`s, so each case gets a subtree.
_MARKUP_SPLITS = [
    (FEATURES.index("furniture"), 0.5),
    (FEATURES.index("content"), -0.5),
    (FEATURES.index("content"), 0.5),
]

_BATCH_BYTES = 1 << 20


def extract_main_text(pages: DataFrame, classifier: Tree | None = None) -> DataFrame:
    """Return each page's `page_id`, `url`, main `text` (one line per content block) and text length `n_chars`.

    The default classifier is trained on `labelled_layouts`. Null, empty or textless HTML yields an empty string,
    malformed markup is parsed on a best-effort basis, and long pages are not truncated. Rows are processed
    independently, so duplicate rows and null ids or URLs are preserved. Empty input returns no rows.
    """
    html = F.make_valid_utf8(text_or_empty("html")).alias("html")
    normalized_pages = repartition_if_small(
        pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html),
        "page_id",
    )
    extract = partial(
        _extract, classifier=default_classifier() if classifier is None else classifier
    )
    return batches.map_batches(
        normalized_pages, extract, "page_id long, url string, text string, n_chars long"
    )


def train_classifier(labelled_pages: DataFrame, max_pages: int = 1_000) -> Tree:
    """Train on up to `max_pages` rows of `html` and its main `text` (one line per block), sampled by hash."""
    sampled_pages = (
        labelled_pages.select("html", "text")
        .dropna()
        .orderBy(F.xxhash64("html", "text"))
        .limit(max_pages)
    )
    return fit_classifier(sampled_pages.collect())


def fit_classifier(pages: Iterable[tuple[str, str]]) -> Tree:
    features, labels = [block_features([])], []
    for html, text in pages:
        blocks, content_lines = extract_text_blocks(html), set(text.split("\n"))
        features.append(block_features(blocks))
        labels += [block.text in content_lines for block in blocks]
    return decision_tree.fit(
        np.concatenate(features),
        np.array(labels, bool),
        TREE_DEPTH,
        MIN_LEAF_BLOCKS,
        _MARKUP_SPLITS,
    )


@cache
def default_classifier() -> Tree:
    return fit_classifier(generate_labelled_pages())


def _extract(stream: Batches, classifier: Tree) -> Iterator[Columns]:
    for batch in batches.split_by_bytes(stream, _BATCH_BYTES, "html"):
        pages = [extract_text_blocks(html) for html in batch["html"].to_pylist()]
        is_content = decision_tree.predict(
            classifier, np.concatenate([block_features(page) for page in pages])
        )
        content_masks = np.split(
            is_content, batches.lengths_to_offsets([len(page) for page in pages])[1:-1]
        )
        texts = [
            "\n".join(block.text for block in compress(*page_and_mask))
            for page_and_mask in zip(pages, content_masks, strict=True)
        ]
        yield {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "text": texts,
            "n_chars": list(map(len, texts)),
        }
