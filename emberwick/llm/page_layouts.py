"""Synthetic training pages with known main text, generated in common website layouts.

Training only on crawled pages with clear markup does not generalize to other pages. The synthetic pages add sections
identified only by class name or not at all, long comments under short articles, adverts between paragraphs and
misleading wrappers. Their text is filler, since no feature depends on the specific letters.
"""

import math
import random

from emberwick.llm.element_purposes import PURPOSES

# Article text and boilerplate use different filler letters, so an article block never equals a boilerplate block.
_ARTICLE_LETTER, _OTHER_LETTER = "a", "o"
_SEMANTIC_TAGS = {
    "content": "article",
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
}


class _SyntheticPage:
    def __init__(self, seed: int):
        self._draw = random.Random(seed)
        self._uses_tags, self._uses_names = (
            self._draw.choice([0, 0.6, 1, 1]) for _ in range(2)
        )
        self._longest_paragraph = self._draw.choice([6, 40, 150, 150, 900])
        self.main_lines: list[str] = []

    def _maybe(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _count(self, min_count: int, max_count: int) -> int:
        return int(
            math.exp(self._draw.uniform(math.log(min_count), math.log(max_count + 1)))
        )

    def _some(self, render, min_count: int, max_count: int) -> str:
        return "".join(render() for _ in range(self._count(min_count, max_count)))

    def _any_of(self, probability: float, *renderers) -> str:
        return "".join(
            render()
            for render in self._draw.sample(renderers, len(renderers))
            if self._maybe(probability)
        )

    def _filler(
        self, min_words: int, max_words: int, letter: str = _OTHER_LETTER
    ) -> str:
        weighted_punctuation = ["", ".", ","], [
            self._draw.choice([1, 12, 12, 200]),
            1,
            1,
        ]
        suffixes = self._draw.choices(
            *weighted_punctuation, k=self._count(min_words, max_words)
        )
        return " ".join(
            letter * self._draw.randint(1, 10) + suffix for suffix in suffixes
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        self.main_lines.append(
            text := self._filler(min_words, max_words, _ARTICLE_LETTER)
        )
        if tag != "h1" and self._maybe(0.15):
            link_end = self._draw.randint(1, 40)
            text = f"<a href=/>{text[:link_end]}</a>{text[link_end:]}"
        if self._maybe(0.06):
            hidden_span = f"<span hidden>{self._filler(1, 12)}</span>"
            text = text + hidden_span if self._maybe(0.7) else hidden_span + text
        return f"<{tag}>{text}</{tag}>" if tag else f"<br><br>{text}<br><br>"

    def _box(self, purpose: str, inner_html: str, must_tell: bool = False) -> str:
        """Render a container that may mark its purpose by semantic tag or class. ``must_tell`` forces at least one."""
        tag = (
            _SEMANTIC_TAGS.get(purpose, "div")
            if self._maybe(self._uses_tags)
            else "div"
        )
        has_class = self._maybe(self._uses_names) or (must_tell and tag == "div")
        return f'<{tag} class="{self._draw.choice(PURPOSES[purpose][1].split()) if has_class else ""}">{inner_html}</{tag}>'

    def _wrapped(self, inner_html: str, probability: float = 0.3) -> str:
        while self._maybe(probability):
            inner_html = f"<div>{inner_html}</div>"
        return inner_html

    def _other(self, min_words: int, max_words: int) -> str:
        return self._draw.choice(
            ["{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>"]
        ).format(self._filler(min_words, max_words))

    def _heading(self) -> str:
        return self._draw.choice(["", "<h2>{}</h2>", "<h3>{}</h3>"]).format(
            self._filler(1, 4)
        )

    def _links(self, max_words: int = 3, as_list: float = 0.7) -> str:
        links = [
            f"<a href=/>{self._filler(1, max_words)}</a>"
            for _ in range(self._count(3, 9))
        ]
        return (
            "<ul><li>" + "<li>".join(links) + "</ul>"
            if self._maybe(as_list)
            else " | ".join(links)
        )

    def _menu(self, must_tell: bool = False) -> str:
        return self._box("menu", self._links(), must_tell)

    def _header(self) -> str:
        template = self._draw.choice(
            ["<h1><a href=/>{}</a></h1>", "<div>{}</div>", "<h1>{}</h1>"]
        )
        inner_html = template.format(self._filler(1, 3)) + self._any_of(
            0.5, self._menu, lambda: self._other(3, 15)
        )
        return self._box("header", inner_html, must_tell=template == "<h1>{}</h1>")

    def _footer(self, must_tell: bool = False) -> str:
        return self._box(
            "footer", self._other(2, 70) + self._any_of(0.4, self._links), must_tell
        )

    def _notice(self, must_tell: bool = False) -> str:
        return self._box(
            "notice",
            self._other(6, 80) + "<button>o</button>" * self._maybe(0.6),
            must_tell,
        )

    def _advert(self, must_tell: bool = False) -> str:
        return self._box(
            "advert",
            self._other(1, 70) + "<a href=/>ooo</a>" * self._maybe(0.4),
            must_tell,
        )

    def _form(self, must_tell: bool = False) -> str:
        return f"<form>{self._heading()}{self._other(2, 30)}<label>ooo</label><input><button>oo</button></form>"

    def _unseen(self, must_tell: bool = False) -> str:
        templates = [
            "<div hidden>{}</div>",
            "<p hidden>{}</p>",
            "<button>{}</button>",
            "<p class=ad>{}</p>",
        ]
        return self._draw.choice(templates).format(self._filler(1, 60))

    def _teaser(self) -> str:
        return self._box(
            "content",
            f"<h3><a href=/>{self._filler(2, 9)}</a></h3>{self._other(5, 40)}",
        )

    def _further_reading(self) -> str:
        return f"<section>{self._heading()}{self._some(self._teaser, 2, 6)}</section>"

    def _sidebar(self, must_tell: bool = False) -> str:
        if self._maybe(0.25):
            return self._box("sidebar", self._some(self._teaser, 1, 4), must_tell=True)
        about_text = self._other(8, 120) * self._maybe(0.4)
        return self._box(
            "sidebar", self._heading() + about_text + self._links(9), must_tell
        )

    def _comments(self, must_tell: bool = False) -> str:
        tag = self._draw.choice(["div", "div", "li", "article"])
        max_words = self._draw.choice([30, 300])

        def render_comment() -> str:
            body = f'<div class="{"text" * self._maybe(self._uses_names)}">{self._other(3, max_words)}</div>'
            return f"<{tag}><a href=/>{self._filler(1, 2)}</a>{body}</{tag}>"

        return self._box(
            "comments",
            self._heading() + self._some(render_comment, 1, 8),
            must_tell or tag == "article",
        )

    def _inset(self) -> str:
        renderers = [
            self._advert,
            self._sidebar,
            self._notice,
            self._form,
            self._unseen,
            self._menu,
        ]
        return self._draw.choice(renderers)(must_tell=True)

    def _table_row(self) -> str:
        return "<tr>" + self._main("td", 1, 3) + self._main("td", 1, 9)

    def _passage(self, paragraph_tag: str) -> str:
        renderer_weights = {
            lambda: self._main(paragraph_tag, 1, self._longest_paragraph): 20,
            lambda: self._main(self._draw.choice(["h2", "h3"]), 1, 10): 2,
            lambda: f"<ul>{self._some(lambda: self._main('li', 1, 25), 2, 6)}</ul>": 1.5,
            lambda: f"<blockquote>{self._main('p', 3, 80)}</blockquote>": 1,
            lambda: f"<figure><img>{self._main('figcaption', 2, 20)}</figure>": 1,
            lambda: f"<table>{self._some(self._table_row, 2, 4)}</table>": 0.7,
            self._inset: 2.5,
        }
        return self._draw.choices(
            list(renderer_weights), list(renderer_weights.values())
        )[0]()

    def _article(self) -> str:
        title = (
            self._main(self._draw.choice(["h1"] * 6 + ["h2"]), 1, 14)
            if self._maybe(0.9)
            else ""
        )
        paragraph_tag = self._draw.choice(["p"] * 12 + ["div", "div", ""])

        def render_section() -> str:
            lead = self._main(paragraph_tag, 1, self._longest_paragraph)
            return lead + (
                self._some(lambda: self._passage(paragraph_tag), 1, 16)
                if self._maybe(0.85)
                else ""
            )

        body = (
            self._some(lambda: f"<section>{render_section()}</section>", 2, 4)
            if self._maybe(0.2)
            else render_section()
        )
        if self._maybe(0.35):
            body = f'<div class="{"entry-content" * self._maybe(self._uses_names)}">{body}</div>'
        after = "".join(
            render(True)
            for render in (self._sidebar, self._footer, self._comments)
            if self._maybe(0.15)
        )
        if title and self._maybe(0.2):
            return self._box(
                "content", f"<header>{title}</header>{body}{after}", must_tell=True
            )
        return (
            title + body + after
            if self._maybe(0.08)
            else self._box("content", title + body + after)
        )

    def html(self) -> str:
        if self._maybe(0.01):
            return self._main("body", 1, 200)
        if self._maybe(0.05):
            return self._article()
        before = self._any_of(0.2, self._menu, self._advert, self._sidebar)
        middle = before + self._wrapped(self._article())
        middle += self._any_of(
            0.4, self._comments, self._sidebar, self._advert, self._form
        )
        middle += self._any_of(0.15, self._further_reading)
        wrappers = ["{}"] * 4 + [
            "<main>{}</main>",
            "<div id=main>{}</div>",
            "<div>{}</div>",
        ]
        wrappers += ["<table><tr><td>{}</table>"]
        wrappers += [
            f"<table><tr><td>{self._links(as_list=0.2)}<tr><td>{self._links()}<td>{{}}</table>"
        ]
        wrappers += ["<div class=has-sidebar>{}</div>", "<form>{}</form>"] * (
            "<h1>" in middle
        )
        top = self._any_of(0.6, self._header, self._menu, self._notice, self._advert)
        bottom = self._footer() * self._maybe(0.9) + self._any_of(
            0.2, self._notice, self._unseen
        )
        return self._wrapped(top + self._draw.choice(wrappers).format(middle) + bottom)


def laid_out_page(seed: int) -> tuple[str, str]:
    """Generate a page with a random layout determined by ``seed``, and return its HTML and main text."""
    page = _SyntheticPage(seed)
    return page.html(), "\n".join(page.main_lines)
