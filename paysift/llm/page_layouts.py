"""Generate synthetic web pages with known main text, to train the extractor when no labelled data is available.

The text is filler, since the features depend only on lengths and structure. Layouts vary in the boilerplate around
the article, and in whether they use semantic tags, descriptive class names, or neither. Some are hard examples:
a content section has a boilerplate-like name, a form wraps the whole page, or an advert appears mid-sentence.
"""

from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from paysift.llm.page_names import PART_WORDS

_SEMANTIC_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
_FILLER_WORDS = "lorem ipsum dolor sit amet elit sed do tempor ut labore et magna aliqua enim ad minim".split()
# Contains a boilerplate keyword, but is used for both content and boilerplate.
_AMBIGUOUS_NAME = "social-lorem"
_NESTINGS = [
    ("figure", "figcaption"),
    ("blockquote", "p"),
    ("dl", "dt dd"),
    ("div", "pre"),
    ("div", "h3 p"),
]
_PAGES_PER_TASK = 100


def generate_synthetic_pages(
    spark: SparkSession, count: int, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic pages with ``html`` and ``main_text`` columns."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = [
                _LayoutGenerator(Random(f"{seed}:{page_id}")).page()
                for page_id in batch["id"].to_pylist()
            ]
            yield pa.record_batch(
                [list(column) for column in zip(*pages)], ["html", "main_text"]
            )

    page_ids_df = spark.range(count, numPartitions=1 + count // _PAGES_PER_TASK)
    return page_ids_df.mapInArrow(generate_batches, "html string, main_text string")


class _LayoutGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.style = rng.choices(["semantic", "classes", "plain"], [5, 3, 2])[0]
        self.wordiness = rng.choice([0.3, 1, 1, 3])
        self.blocks = []

    def page(self) -> tuple[str, str]:
        body = self.fragment() if self.chance(0.08) else self.site()
        return (
            f"<html><body>{body}</body></html>" if self.chance(0.7) else body
        ), "\n".join(self.blocks)

    def fragment(self) -> str:
        """Generate text with little or no surrounding markup."""
        if self.chance(0.5):
            return self.text(90)
        return (
            self.flow(self.random.randint(1, 3)) if self.chance(0.6) else self.article()
        )

    def site(self) -> str:
        top = self.some(header=0.5, menu=0.8, notice=0.3, advert=0.5)
        article = self.article() if self.style == "plain" or self.chance(0.97) else ""
        if article.startswith("<article") and self.chance(0.35):
            article += (
                self.teasers()
                if self.chance(0.6) or "<h1" not in article
                else self.unnamed_box()
            )
        middle = (
            self.some(sidebar=0.2)
            + article
            + self.some(advert=0.2, comments=0.4, form=0.2, sidebar=0.4)
        )
        for _ in range(self.random.choice([0, 0, 1, 2])):
            tag = "main" if self.style == "semantic" and self.chance(0.5) else "div"
            class_names = (
                ["page", "row", "content", "main", "layout-sidebar"]
                if self.style != "plain"
                else ["row"]
            )
            middle = (
                f'<{tag} class="{self.random.choice(class_names)}">{middle}</{tag}>'
            )
        if self.style == "plain" and self.chance(0.15):
            middle = (
                f"<table><tr><td>{self.links(2)}</td><td>{middle}</td></tr></table>"
            )
        body = top + middle + self.some(footer=0.9, notice=0.15)
        return (
            f"<form>{body}</form>"
            if self.style != "plain" and self.chance(0.05)
            else body
        )

    def article(self) -> str:
        parts = [self.kept("h1", 10)] if self.chance(0.9) else []
        if parts and self.style != "plain" and self.chance(0.2):
            parts = [
                self.box(
                    "header",
                    parts[0] + (self.kept("p", 30) if self.chance(0.3) else ""),
                    "header",
                )
            ]
        body = self.flow(
            self.random.choice(
                [1, 1, 2, 3, 5, 8, 14, 25]
                if self.style != "plain"
                else [2, 3, 5, 8, 14]
            )
        )
        for _ in range(self.random.choice([0, 0, 0, 1, 2])):
            section_id = self.random.choice([_AMBIGUOUS_NAME, "part"])
            heading = self.kept("h2", 7) if self.chance(0.7) else ""
            body += f'<section id="{section_id}">{heading}{self.flow(self.random.randint(1, 3))}</section>'
        parts.append(self.box("content", body, "div") if self.chance(0.25) else body)
        if self.style != "plain":
            parts.append(self.some(footer=0.1, comments=0.1, menu=0.05))
        article_html = "".join(parts)
        return (
            article_html
            if self.chance(0.08)
            else self.box(
                "content", article_html, "article" if self.chance(0.85) else "main"
            )
        )

    def flow(self, n_paragraphs: int) -> str:
        """Generate paragraphs interleaved with headings, lists, tables, nested blocks and boilerplate."""
        parts = []
        for _ in range(n_paragraphs):
            parts.append(
                self.kept(
                    self.random.choices(
                        ["p", "blockquote", "pre", "div"], [30, 1, 1, 2]
                    )[0],
                    90,
                )
            )
            if self.chance(0.03):
                parts.append(self.text(40))
            if self.chance(0.08):
                parts.append(self.kept("h2", 7))
            if self.chance(0.1):
                item_template = (
                    "<li><a href='#'>{}</a></li>" if self.chance(0.4) else "<li>{}</li>"
                )
                parts.append(
                    f"<ul>{''.join(item_template.format(self.text(9)) for _ in range(self.random.randint(2, 6)))}</ul>"
                )
            if self.chance(0.03):
                parts.append(self.table())
            if self.chance(0.08):
                outer_tag, inner_tags = self.random.choice(_NESTINGS)
                blocks = [
                    self.kept(tag, 20)
                    for tag in inner_tags.split() * self.random.randint(1, 2)
                ]
                parts.append(f"<{outer_tag}>{''.join(blocks)}</{outer_tag}>")
            if self.style != "plain":
                parts.append(
                    self.some(advert=0.04, sidebar=0.02, notice=0.02, form=0.01)
                )
        return "".join(parts)

    def table(self) -> str:
        n_columns = self.random.randint(2, 4)
        cell_tags = ["th"] * self.chance(0.6) + ["td"] * self.random.randint(1, 3)
        return f"<table>{''.join('<tr>' + ''.join(self.kept(tag, 4) for _ in range(n_columns)) for tag in cell_tags)}</table>"

    def furniture(self, part: str) -> str:
        if part == "menu":
            inner_html = self.links(2)
        elif part == "sidebar":
            inner_html = f"<h3>{self.words(3)}</h3>" + (
                self.links(8) if self.chance(0.7) else f"<p>{self.words(60)}</p>"
            )
        elif part == "comments":
            inner_html = f"<h3>{self.words(2)}</h3>" + "".join(
                self.comment() for _ in range(self.random.randint(1, 6))
            )
        elif part == "header":
            tag = self.random.choice(["div", "div", "p", "h1"])
            inner_html = f"<{tag}>{self.words(4)}</{tag}>" + self.some(menu=0.4)
        else:
            inner_html = self.words(self.random.choice([12, 40]))
            inner_html = f"<p>{inner_html}</p>" if self.chance(0.3) else inner_html
            inner_html += self.links(2) if self.chance(0.2) else ""
        return self.box(part, inner_html, _SEMANTIC_TAGS.get(part, "div"))

    def teasers(self) -> str:
        """Generate related-article cards, each with a linked heading and an excerpt."""
        tag = self.random.choice(["article", "div"])
        count = self.random.randint(1, 5)
        cards = (
            f'<{tag}><h3><a href="#">{self.words(8)}</a></h3><p>{self.words(40)}</{tag}>'
            for _ in range(count)
        )
        return f"<section><h2>{self.words(3)}</h2>{''.join(cards)}</section>"

    def unnamed_box(self) -> str:
        """Generate boilerplate prose that differs from main text only by its position outside the article."""
        heading = f"<h2>{self.words(3)}</h2>" if self.chance(0.5) else ""
        return f"<div>{heading}{''.join(f'<p>{self.words(60)}' for _ in range(self.random.randint(1, 4)))}</div>"

    def comment(self) -> str:
        text = f"<p>{self.words(60)}</p>"
        text = self.box("content", text, "div") if self.chance(0.2) else text
        author = (
            f'<div><a href="#">{self.words(2)}</a></div>'
            if self.style == "plain" or self.chance(0.6)
            else ""
        )
        return self.box(
            "comments", author + text, self.random.choice(["div", "div", "article"])
        )

    def box(self, part: str, inner_html: str, semantic_tag: str) -> str:
        tag = semantic_tag if self.style == "semantic" and self.chance(0.9) else "div"
        use_descriptive_class = self.style != "plain" and self.chance(
            0.97 if tag == "div" or part == "comments" else 0.3
        )
        class_name = self.name(part) if use_descriptive_class else "box"
        if use_descriptive_class and part != "content" and self.chance(0.15):
            tag, class_name = (
                ("site-part", class_name)
                if self.chance(0.7)
                else (tag, _AMBIGUOUS_NAME)
            )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def kept(self, tag: str, max_words: int) -> str:
        first, _, rest = self.text(max_words).partition(" ")
        first = f'<a href="#">{first}</a>' if self.chance(0.15) else first
        if self.chance(0.05):
            part = self.random.choice(
                [
                    "advert",
                    "advert",
                    "notice",
                    "sidebar",
                    "form",
                    "comments",
                    "menu",
                    "footer",
                ]
            )
            inline_tag = self.random.choice(["span", "a"])
            first += f' <{inline_tag} class="{self.name(part)}">{self.words(12)}</{inline_tag}>'
        return f"<{tag}>{first} {rest}</{tag}>"

    def text(self, max_words: int) -> str:
        # Prefix the block index so that a short block cannot collide with identical text outside the article.
        self.blocks.append(f"{len(self.blocks)}{self.words(max_words)}")
        return self.blocks[-1]

    def name(self, part: str) -> str:
        return self.random.choice(PART_WORDS[part].split())

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="#">{self.words(max_words)}</a>'
            for _ in range(self.random.randint(2, 8))
        ]
        return (
            "<ul><li>" + "<li>".join(links) + "</ul>"
            if self.chance(0.7)
            else " | ".join(links)
        )

    def some(self, **probabilities: float) -> str:
        return "".join(
            self.furniture(part)
            for part, probability in probabilities.items()
            if self.chance(probability)
        )

    def words(self, most: int) -> str:
        most = round(most * self.wordiness) if most > 20 else most
        count = self.random.randint(1, 3 if self.chance(0.1) else most)
        punctuation = self.random.choices(
            ["", ",", "."], [self.random.choice([4, 12, 60]), 1, 1], k=count
        )
        return " ".join(
            word + mark
            for word, mark in zip(
                self.random.choices(_FILLER_WORDS, k=count), punctuation
            )
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
