"""Generate a small synthetic training set for the default block classifier.

Pages are assembled from common site components and filled with placeholder words, in three markup styles: semantic
elements, class names, and bare `div`s. Prefer labelled pages from the target sites when available.
"""

from collections.abc import Iterator
from itertools import batched
from random import Random

_STYLES = ("semantic", "classes", "bare")

# Sampling weights for article blocks, keyed by (tag, min words, max words). None is a link to another page.
_BLOCK_WEIGHTS = {
    ("p", 12, 120): 14,
    ("p", 1, 14): 4,
    ("h2", 1, 8): 3,
    ("li", 2, 16): 2,
    ("blockquote", 5, 40): 1,
    None: 1,
}


def generate_labelled_pages(
    n_pages: int = 900, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Generate (HTML, main text) pairs, where the main text has one line per content block."""
    rng = Random(seed)
    return (
        _Page(rng, _STYLES[index % len(_STYLES)]).build() for index in range(n_pages)
    )


class _Page:
    def __init__(self, rng: Random, style: str):
        self._random = rng
        self._style = style
        self._main_text = []

    def build(self) -> tuple[str, str]:
        article = self._article()
        if self._style != "bare" and self._random.random() < 0.4:
            article += self._part("aside", "promo", self._words(2, 60)) + self._content(
                "p", 1, 120
            )
        is_wrapped = self._random.random() < 0.8
        if is_wrapped:
            article = self._part("article", "post-content", article)
        leading_parts = [
            self._part("header", "masthead", f"<div>{self._words(1, 6)}</div>"),
            self._part("nav", "menu", self._links(1, 3)),
            self._part(
                "dialog",
                "cookie-notice",
                f"<p>{self._words(5, 40)} {self._link(0, 4)}</p>",
            ),
            f"<div>{self._link(1, 2)} &gt; {self._link(1, 2)} &gt; {self._words(1, 2)}</div>",
        ]
        n_author_words = self._random.choice([0, 2])
        comments = (
            f"<div><b>{self._words(n_author_words, n_author_words)}</b><p>{self._words(3, 80)}</p></div>"
            for _ in range(3)
        )
        trailing_parts = [
            self._part(
                'section id="comments"',
                "comments",
                f"<h3>{self._words(0, 1)}</h3>{''.join(comments)}",
            ),
            self._part("aside", "related", f"<p>{self._words(15, 50)}</p>"),
            self._part(
                "aside", "sidebar", f"<h3>{self._words(1, 3)}</h3>{self._links(3, 9)}"
            ),
            self._part(
                "aside", "advert", f"<p>{self._link(0, 9)} {self._words(1, 14)}</p>"
            ),
            self._part(
                "form", "newsletter", f"<label>{self._words(1, 9)}</label><input>"
            ),
            self._part(
                "footer",
                "footer",
                f"{self._links(1, 2)}<p>&copy; {self._words(3, 20)}</p>",
            ),
        ]
        if is_wrapped:
            leading_parts.append(f"<div>{self._words(3, 40)}</div>")
            trailing_parts.insert(0, f"<div><p>{self._words(3, 50)}</p></div>")
        return (
            f"<body>{self._some(leading_parts)}{article}{self._some(trailing_parts)}</body>",
            "\n".join(self._main_text),
        )

    def _some(self, parts: list[str]) -> str:
        sample_rate = self._random.choice([0, 0.4, 0.8, 1])
        return "".join(part for part in parts if self._random.random() < sample_rate)

    def _article(self) -> str:
        headline, blocks = (
            self._content("h1", 1, 14) if self._random.random() < 0.85 else ""
        ), []
        for block_spec in self._random.choices(
            list(_BLOCK_WEIGHTS), _BLOCK_WEIGHTS.values(), k=self._random.randint(3, 14)
        ):
            blocks.append(
                self._content(*block_spec)
                if block_spec
                else f"<p>{self._words(0, 1)} {self._link(3, 12)}</p>"
            )
        if section_size := self._random.choice([0, 0, 0, 1, 2, 4, len(blocks)]):
            blocks = [
                f"<div>{''.join(section_blocks)}</div>"
                for section_blocks in batched(blocks, section_size)
            ]
        return self._random.choice(
            [headline, headline, f"<div>{headline}</div>"]
        ) + "".join(blocks)

    def _content(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        self._main_text.append(text)
        words = text.split()
        n_link_words = min(self._random.choice([0, 0, 0, 2, 5, 9]), len(words) // 2)
        return f'<{tag}><a href="/">{" ".join(words[:n_link_words])}</a> {" ".join(words[n_link_words:])}</{tag}>'

    def _part(self, tag: str, class_name: str, inner_html: str) -> str:
        start_tag = (tag, f'div class="{class_name}"', "div")[
            _STYLES.index(self._style)
        ]
        return f"<{start_tag}>{inner_html}</{start_tag.split()[0]}>"

    def _links(self, min_words: int, max_words: int) -> str:
        return f"<ul>{''.join(f'<li>{self._link(min_words, max_words)}</li>' for _ in range(self._random.randint(2, 6)))}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{self._random.randrange(10_000)}"
            for _ in range(self._random.randint(min_words, max_words))
        )
