"""Generate synthetic training pages from common site layouts when no hand-labelled data exists.

The text is placeholder content, since no feature depends on the words. Only the structure varies:
semantic tags, divs with or without class names, and the boilerplate around and inside the article.
"""

from collections.abc import Callable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetvitals.llm.batches import Batches, map_batches
from fleetvitals.llm.extraction.dom import LABEL_ATTRIBUTE, TOKENS_BY_TRAIT, Trait

_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_NOT_MAIN = f' {LABEL_ATTRIBUTE}="0"'


def generate_labelled_pages(spark: SparkSession, num_pages: int = 1_500) -> DataFrame:
    """Deterministically generate ``num_pages`` distinct labelled pages in an ``html`` column."""
    return map_batches(
        spark.range(num_pages, numPartitions=4), _generate_page_batches, "html string"
    )


def generate_labelled_page(seed: int) -> str:
    """Generate one labelled HTML page from the given seed."""
    return _SiteGenerator(seed).page()


def _generate_page_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch(
            {"html": [generate_labelled_page(seed) for seed in batch["id"].to_pylist()]}
        )


class _SiteGenerator:
    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        # Probabilities of using a semantic tag and, failing that, a descriptive class name.
        self.semantic, self.named = self.random.choice(
            [
                (1, 1),
                (1, 1),
                (1, 0.6),
                (0.6, 0.9),
                (0, 1),
                (0, 1),
                (0, 0.7),
                (0, 0),
                (0, 0),
            ]
        )
        self.uses_tables = not self.semantic and self.chance(0.15)
        self.clutter = self.random.choice([0.25, 0.5, 0.8])

    def page(self) -> str:
        main_column = (
            self.some(self.advert, self.menu, self.notice, share=0.5) + self.article()
        )
        main_column += self.some(self.advert, self.related, self.comments, self.form)
        if self.chance(0.5):
            main_column = self.part("main", Trait.CONTENT_TOKEN, main_column)
        columns = [main_column, self.some(self.sidebar)]
        self.random.shuffle(columns)
        content_html = "".join(columns)
        if self.uses_tables:
            content_html = (
                f"<table><tr><td>{columns[0]}</td><td>{columns[1]}</td></tr></table>"
            )
        header_html = self.some(self.notice, self.advert) + self.some(
            self.header, self.menu, share=2
        )
        footer_html = self.some(self.footer, share=3) + self.some(
            self.notice, self.advert, share=0.5
        )
        body = self.wrapped(header_html + self.wrapped(content_html) + footer_html)
        return f"<html><head></head><body>{body}</body></html>"

    def article(self) -> str:
        has_markup_hints = self.semantic == 1 or self.named == 1
        num_paragraphs = self.random.choice(
            [0, 1, 1, 2, 3, 5, 9, 20] if has_markup_hints else [2, 3, 5, 9, 14]
        )
        tag = "div" if self.chance(0.12) else "p"
        word_counts = (
            [1, 4, 12, 30, 60, 120, 400]
            if has_markup_hints
            else [6, 30, 60, 60, 120, 200]
        )
        blocks = []
        for _ in range(num_paragraphs):
            blocks.append(
                f"<{tag}>{self.prose(self.random.choice(word_counts))}</{tag}>"
            )
            if self.chance(0.2):
                blocks.append(self.illustration())
            if self.chance(0.2 * self.clutter * self.named):
                blocks.append(self.inset())
        if self.chance(0.15):
            sections = "".join(blocks[: num_paragraphs // 2]), "".join(
                blocks[num_paragraphs // 2 :]
            )
            container_tag = "section" if self.semantic else "div"
            blocks = [
                f"<{container_tag}>{section}</{container_tag}>" for section in sections
            ]
        body = "".join(blocks)
        if self.chance(0.3):
            body = self.part("div", Trait.CONTENT_TOKEN, body)
        if self.named == 1:
            body += self.some(
                self.related, self.comments, self.footer, self.form, share=0.3
            )

        level = self.random.choice("111112")
        title = (
            f"<h{level}{_MAIN}>{self.words(8)}</h{level}>" if self.chance(0.9) else ""
        )
        if self.chance(0.15):
            return f"<div>{title}{self.part('article', Trait.CONTENT_TOKEN, body, _MAIN)}</div>"
        if level == "1" and self.chance(0.15):
            title = self.part("header", Trait.HEADER_TOKEN, title)
        container_tag = "main" if self.chance(0.2) else "article"
        return self.part(container_tag, Trait.CONTENT_TOKEN, title + body, _MAIN)

    def illustration(self) -> str:
        """Generate a non-paragraph article block, such as a heading, list or table."""
        text = self.words(self.random.choice([4, 12, 40]))
        row = f"<tr>{self.several(lambda: f'<td>{self.words(2)}</td>')}</tr>"
        return self.random.choice(
            [
                f"<h2>{self.words(5)}</h2>",
                f"<h3>{self.words(3)}</h3>",
                f"<ul>{self.several(lambda: f'<li>{self.prose(10)}</li>')}</ul>",
                f"<table>{row * self.random.randint(1, 3)}</table>",
                f"<blockquote><p>{text}</p></blockquote>",
                f"<blockquote>{text}</blockquote>",
                f"<div><pre>{text}</pre></div>",
                f"<figure><img><figcaption>{text}</figcaption></figure>",
                text,
            ]
        )

    def inset(self) -> str:
        """Generate boilerplate between paragraphs that is identifiable only by its markup."""
        tag = self.random.choice(["div", "div", "div", "p", "span"])
        class_attr = f' class="{self.name(Trait.FURNITURE_TOKEN)}"'
        if self.chance(0.3 * self.semantic):
            tag, class_attr = "aside", ""
        generate_text = self.words if tag in ("p", "span") else self.blurb
        return f"<hr><{tag}{class_attr}{_NOT_MAIN}>{generate_text(self.random.choice([4, 15, 50]))}</{tag}>"

    def header(self) -> str:
        tag = self.random.choice(["div", "div", "p", "h1", "h2"])
        inner_html = (
            f"<{tag}>{self.random.choice([self.link(2), self.words(2)])}</{tag}>"
        )
        inner_html += self.some(lambda: self.blurb(10), self.menu, self.form)
        return self.part("header", Trait.HEADER_TOKEN, inner_html, _NOT_MAIN)

    def menu(self) -> str:
        return self.furniture("nav", self.links(self.random.choice([1, 2])))

    def notice(self) -> str:
        return self.furniture(
            "div", self.blurb(25) + self.some(lambda: "<button>x</button>")
        )

    def advert(self) -> str:
        inner_html = (
            self.link(8)
            if self.chance(0.3)
            else self.blurb(self.random.choice([2, 10, 40]))
        )
        return self.furniture("div", inner_html)

    def related(self) -> str:
        inner_html = self.links(7) if self.chance(0.6) else self.several(self.teaser)
        return self.furniture(
            self.random.choice(["aside", "div"]),
            f"<h3>{self.words(2)}</h3>{inner_html}",
        )

    def teaser(self) -> str:
        tag = "article" if self.chance(0.4 * self.semantic) else "div"
        return f"<{tag}><h4>{self.link(6)}</h4><p>{self.words(18)}</p></{tag}>"

    def sidebar(self) -> str:
        about_html = (
            f"<h3>{self.words(2)}</h3>{self.blurb(self.random.choice([10, 40, 90]))}"
        )
        inner_html = self.some(
            lambda: about_html,
            lambda: self.links(3),
            self.related,
            self.advert,
            self.form,
        )
        return self.furniture("aside", inner_html or about_html)

    def form(self) -> str:
        inner_html = (
            f"{self.some(lambda: self.blurb(15))}<label>{self.words(2)}</label><input>"
        )
        return f"<form{_NOT_MAIN}>{inner_html}<button>x</button></form>"

    def comments(self) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "article" if self.semantic else "p"]
        )
        class_attr = self.random.choice(["", ' class="comment"']) if self.named else ""
        avg_words = self.random.choice([10, 40, 120])
        author_template = self.random.choice(
            ["", "<div>{}</div>", "<h4>{}</h4>", "<b>{}</b>"]
        )
        reply_link = self.random.choice(
            ["", "", self.link(1), f"<div>{self.link(1)}</div>"]
        )

        def generate_comment() -> str:
            author = author_template.format(
                self.random.choice([self.link(2), self.words(3)])
            )
            text = (
                self.words(avg_words)
                if tag == "p"
                else author + self.blurb(avg_words) + reply_link
            )
            return f"<{tag}{class_attr}>{text}</{tag}>"

        inner_html = self.some(
            lambda: f"<h3>{self.words(2)}</h3>", share=2
        ) + self.several(generate_comment)
        return self.part(
            "div", Trait.COMMENT_TOKEN, inner_html + self.some(self.form), _NOT_MAIN
        )

    def footer(self) -> str:
        text = self.blurb(self.random.choice([5, 15, 50]))
        return self.furniture("footer", self.some(lambda: self.links(2)) + text)

    def wrapped(self, inner_html: str) -> str:
        """Add random layout wrappers, which may be forms or have misleading class names."""
        while self.chance(0.25):
            class_name = self.random.choice(
                ["", "", "row", "content", "main", "has-sidebar", "nav-open"]
            )
            tag = "form" if self.chance(0.08) else "div"
            inner_html = f'<{tag} class="{class_name if self.named else ""}">{inner_html}</{tag}>'
        return inner_html

    def furniture(self, tag: str, inner_html: str) -> str:
        return self.part(tag, Trait.FURNITURE_TOKEN, inner_html, _NOT_MAIN)

    def part(
        self, tag: str, trait: Trait, inner_html: str, label_attr: str = ""
    ) -> str:
        tag = tag if self.chance(self.semantic) else "div"
        class_name = (
            self.name(trait) if self.chance(self.named if tag == "div" else 0.3) else ""
        )
        if self.uses_tables and self.chance(0.5):
            return f'<table><tr><td class="{class_name}"{label_attr}>{inner_html}</td></tr></table>'
        return f'<{tag} class="{class_name}"{label_attr}>{inner_html}</{tag}>'

    def name(self, trait: Trait) -> str:
        traits = [Trait.CONTENT_TOKEN, trait] if self.chance(0.15) else [trait]
        return "-".join(self.random.choice(TOKENS_BY_TRAIT[t].split()) for t in traits)

    def blurb(self, avg_words: int) -> str:
        return self.random.choice(["{}", "<p>{}</p>", "<div>{}</div>"]).format(
            self.prose(avg_words)
        )

    def links(self, avg_words: int) -> str:
        if self.chance(0.3):
            return self.several(lambda: f"{self.link(avg_words)} | ")
        return f"<ul>{self.several(lambda: f'<li>{self.link(avg_words)}</li>', most=7)}</ul>"

    def link(self, avg_words: int) -> str:
        return f'<a href="/">{self.words(avg_words)}</a>'

    def prose(self, avg_words: int) -> str:
        return self.words(avg_words) + (f" {self.link(3)}" if self.chance(0.2) else "")

    def words(self, avg_words: int) -> str:
        return " ".join(
            ["lorem"] * max(1, round(avg_words * self.random.uniform(0.4, 1.6)))
        )

    def several(self, factory: Callable[[], str], most: int = 4) -> str:
        return "".join(factory() for _ in range(self.random.randint(1, most)))

    def some(self, *factories: Callable[[], str], share: float = 1) -> str:
        return "".join(
            factory() for factory in factories if self.chance(self.clutter * share)
        )

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability
