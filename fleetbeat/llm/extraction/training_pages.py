"""Weakly labelled and synthetic training pages for corpora without labels."""

from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbeat.llm.extraction.dom import Forest, SemanticHint
from fleetbeat.llm.support.batches import sanitize_text
from fleetbeat.llm.support.tables import hash_sample

LabelledPage = tuple[str, str]


def landmark_labelled_pages(
    pages_df: DataFrame, max_pages: int = 200, max_page_bytes: int = 100_000
) -> list[LabelledPage]:
    """Build a weakly labelled training sample from pages with exactly one <article>.

    The label is that element's text, excluding any boilerplate marked within it. Candidates come
    from a hash sample of `max_pages` distinct pages; those over `max_page_bytes` are skipped.
    """
    sample_df = hash_sample(
        pages_df.select(sanitize_text("html").alias("html")), "html", max_pages
    )
    has_one_article = F.regexp_count("html", F.lit(r"(?i)<article[\s>]")) == 1
    article_html = F.regexp_extract("html", r"(?is)<article[\s>].*?(</article|\z)", 0)
    eligible_df = sample_df.filter(
        (F.octet_length("html") <= max_page_bytes) & has_one_article
    )
    article_by_page = dict(sorted(eligible_df.select("html", article_html).collect()))
    articles = Forest(article_by_page.values())
    in_boilerplate = articles.inherited(articles.mark == SemanticHint.FURNITURE)
    return list(zip(article_by_page, articles.page_texts(~in_boilerplate)))


def starter_pages(count: int = 300, seed: int = 0) -> list[LabelledPage]:
    """Generate synthetic pages with common layouts and placeholder text.

    These cover types of boilerplate that may be missing from the corpus's own labelled pages.
    """
    rng = Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: Random):
        self._random = rng
        self._main_blocks: list[str] = []
        self._uses_semantic_tags = rng.random() < 0.5
        self._paragraph_tag = rng.choice(["p", "p", "p", "div"])

    def page(self) -> LabelledPage:
        main_column = self._article() + self._some(
            self._comments, self._related, self._advert
        )
        middle = [
            self._maybe_within("main", "content", main_column),
            self._some(self._sidebar),
        ]
        self._random.shuffle(middle)
        top = self._some(self._notice, self._header, self._menu, self._advert)
        bottom = self._some(self._form, self._footer, self._notice)
        if self._random.random() < 0.2:
            bottom += self._several(lambda: f"<tr><td>{self._words(4, 25)}.")
            body = f"<table><tr><td>{top}<tr><td>{'<td>'.join(middle)}<tr><td>{bottom}</table>"
        else:
            css_class = self._random.choice(["row", "has-sidebar"])
            body = top + self._maybe_within("div", css_class, "".join(middle)) + bottom
        return self._maybe_within("div", "page", body), "\n".join(self._main_blocks)

    def _article(self) -> str:
        headline = self._main("h1", 3, 12, "") if self._random.random() < 0.85 else ""
        builders = [self._paragraph] * 12 + [
            self._subheading,
            self._list,
            self._table,
            self._insert,
        ]
        builders.append(self._bare_lines)
        count = self._random.choice([0, 1, 2, 4, 6, 10, 20])
        body = self._main(self._paragraph_tag, 20, 120)
        body += "".join(self._random.choice(builders)() for _ in range(count))
        headline = self._maybe_within("header", "title", headline, chance=0.2)
        body = self._maybe_within("section", "text", body, chance=0.3)
        boilerplate = self._some(
            self._related, self._comments, self._footer, chance=0.1
        )
        return self._element("article", "post", headline + body + boilerplate)

    def _paragraph(self) -> str:
        tag = self._random.choice([self._paragraph_tag] * 8 + ["blockquote", "pre"])
        if self._random.random() < 0.8:
            return self._main(tag, 1, self._random.choice([8, 40, 120]))
        prefix = self._words(3, 40)
        link_text = self._words(1, 4)
        self._main_blocks.append(f"{prefix} {link_text}.")
        return f"<{tag}>{prefix} <a>{link_text}</a>.</{tag}>"

    def _bare_lines(self) -> str:
        return self._several(lambda: self._main("span", 3, 60) + "<br>")

    def _subheading(self) -> str:
        return self._main("h2", 2, 8, "")

    def _list(self) -> str:
        return f"<ul>{self._several(lambda: self._main('li', 2, 20, ''))}</ul>"

    def _table(self) -> str:
        return f"<table><tr>{self._several(lambda: self._main('td', 1, 5, ''))}</tr></table>"

    def _insert(self) -> str:
        return self._random.choice([self._advert, self._related, self._form])()

    def _header(self) -> str:
        site_name = self._block(self._random.choice(["div", "p", "h1"]), 1, 4, "")
        return self._element(
            "header", "masthead", site_name + self._some(self._menu, self._form)
        )

    def _menu(self) -> str:
        return self._element("nav", "menu", self._links(2))

    def _related(self) -> str:
        return self._element(
            "aside", "related", self._block("h3", 1, 3, "") + self._links(10)
        )

    def _sidebar(self) -> str:
        about = self._block("h3", 1, 3, "") + self._several(
            lambda: self._block("p", 5, 40), most=2
        )
        return self._element(
            "aside", "sidebar", about + self._some(self._related, self._advert)
        )

    def _advert(self) -> str:
        text = self._random.choice([self._words(3, 25) + ".", self._block("p", 3, 25)])
        return self._element("div", "ad", text)

    def _notice(self) -> str:
        button = self._some(lambda: self._block("button", 1, 2, ""))
        return self._element("div", "cookie-notice", self._block("p", 8, 40) + button)

    def _form(self) -> str:
        fields = (
            self._block("label", 1, 12) + "<input>" + self._block("button", 1, 2, "")
        )
        return self._element("form", "signup", fields)

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._some(lambda: self._block("div", 1, 4, ""))
            return self._maybe_within(
                "div", "item", author + self._block("p", 3, 60), chance=0.8
            )

        heading = self._some(lambda: self._block("h3", 1, 3, ""))
        return self._element(
            "div", "comments", heading + self._several(build_comment, self._list_size())
        )

    def _footer(self) -> str:
        text = self._random.choice([self._words(4, 25) + ".", self._block("p", 4, 25)])
        return self._element(
            "footer", "footer", text + self._some(lambda: self._links(2))
        )

    def _links(self, max_words: int) -> str:
        template = self._random.choice(["<li><a>{}</a></li>", "<a>{}</a> | "])
        links = self._several(
            lambda: template.format(self._words(1, max_words)), self._list_size()
        )
        return f"<ul>{links}</ul>" if template.startswith("<li>") else links

    def _element(self, tag: str, css_class: str, inner: str) -> str:
        if self._uses_semantic_tags and tag != "div":
            return f"<{tag}>{inner}</{tag}>"
        return f'<div class="{css_class}">{inner}</div>'

    def _maybe_within(
        self, tag: str, css_class: str, inner: str, chance: float = 0.5
    ) -> str:
        return (
            self._element(tag, css_class, inner)
            if self._random.random() < chance
            else inner
        )

    def _some(self, *builders, chance: float = 0.5) -> str:
        return "".join(build() for build in builders if self._random.random() < chance)

    def _list_size(self) -> int:
        """Pick a maximum list size, sometimes large so the model won't learn length as content."""
        return 40 if self._random.random() < 0.1 else 5

    def _several(self, build, most: int = 5) -> str:
        return "".join(build() for _ in range(self._random.randint(1, most)))

    def _main(self, tag: str, min_words: int, max_words: int, suffix: str = ".") -> str:
        self._main_blocks.append(self._words(min_words, max_words) + suffix)
        return f"<{tag}>{self._main_blocks[-1]}</{tag}>"

    def _block(
        self, tag: str, min_words: int, max_words: int, suffix: str = "."
    ) -> str:
        return f"<{tag}>{self._words(min_words, max_words)}{suffix}</{tag}>"

    def _words(self, min_words: int, max_words: int) -> str:
        count = self._random.randint(min_words, max_words)
        return " ".join(f"{self._random.getrandbits(20):x}" for _ in range(count))
