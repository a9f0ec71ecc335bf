"""Made-up pages with their main text. Some use semantic tags, some class names, and some bare `div`s."""

from random import Random

from tallyhouse.llm.examples.prose import generate_filler_text

# Semantic markup variants for each page section.
_SEMANTIC_TAGS = {
    "header": ("header", 'div id="header"', 'div role="banner"'),
    "menu": ("nav", 'div class="main-menu"', 'div role="navigation"'),
    "notice": ('div class="cookie-notice"', "dialog open", 'div role="alert"'),
    "advert": ('div class="ad"', 'div class="sponsored"', "aside"),
    "form": ("form", 'div class="newsletter"'),
    "comments": ('section id="comments"', 'div class="commentList"'),
    "sidebar": ("aside", 'div class="sidebar"', 'div class="related"'),
    "footer": ("footer", 'div id="footer"'),
    "article": ("article", "article", "main", 'div class="post"', 'div id="content"'),
}


class _PageBuilder:
    """Builds one HTML page and records its article blocks in `main_text`."""

    def __init__(self, rng: Random):
        self.random = rng
        self.main_text: list[str] = []
        self.declares_article = rng.random() < 0.7
        self.declares_furniture = rng.random() < 0.6

    def html(self) -> str:
        leading_boilerplate = self._some(
            ["notice", "header", "menu", "advert", "sidebar"]
        )
        content = self._article() + self._some(["comments", "sidebar", "form"])
        if content.startswith("<article") and self.random.random() < 0.4:
            content = _render_element("main", content)
        return f"<html><head><title>{self._words(2, 8)}</title></head><body>{leading_boilerplate}{content}{self._some(['footer'])}"

    def _article(self) -> str:
        rng, title = self.random, self._kept("h1", 2, 14)
        if not self.declares_article:
            # Without semantic markup, short blocks are only identifiable as content when between long blocks.
            body = [self._kept("p", 20, 120)]
            for _ in range(rng.randint(0, 5)):
                body += (
                    [self._kept(rng.choice(["h2", "p"]), 1, 15)]
                    if rng.random() < 0.4
                    else []
                )
                body += [self._kept(rng.choice(["p", "p", "div"]), 20, 120)]
            return _render_element("div", title + "".join(body))

        if rng.random() < 0.3:
            title = _render_element(
                "header",
                title + _render_element(rng.choice(["p", "div"]), self._words(2, 12)),
            )
        body = []
        for _ in range(rng.randint(0, 9)):
            tag = rng.choice(
                ["p", "p", "p", "p", "h2", "li", "td", "div", "blockquote"]
            )
            body.append(self._kept(tag, *rng.choice([(1, 3), (2, 20), (20, 200)])))
            if rng.random() < 0.15:
                body.append(
                    self._furniture(
                        rng.choice(["advert", "form", "sidebar", "comments"]),
                        declared=True,
                    )
                )
        links = _render_element("div", self._links()) if rng.random() < 0.3 else ""
        return _render_element(
            rng.choice(_SEMANTIC_TAGS["article"]), title + "".join(body) + links
        )

    def _kept(self, tag: str, min_words: int, max_words: int) -> str:
        """Render an article block and record it in `main_text`. A trailing period distinguishes it from boilerplate."""
        words = f"{self._words(min_words, max_words)}.".split()
        self.main_text.append(" ".join(words))
        link_densities = [0, 0, 0, 0.1, 0.3] + (
            [0.6, 1] if self.declares_article and tag in ("p", "h1", "h2") else []
        )
        n_linked = int(len(words) * self.random.choice(link_densities))
        return _render_element(
            tag,
            _render_element('a href="/"', " ".join(words[:n_linked]))
            + " "
            + " ".join(words[n_linked:]),
        )

    def _some(self, sections: list[str]) -> str:
        # Long user comments can only be distinguished from the article if one of the two has semantic markup.
        eligible = [
            section
            for section in sections
            if section != "comments" or self.declares_furniture or self.declares_article
        ]
        return "".join(
            self._furniture(section, self.declares_furniture)
            for section in eligible
            if self.random.random() < 0.6
        )

    def _furniture(self, section: str, declared: bool) -> str:
        rng = self.random
        max_words = 60 if declared or self.declares_article else 12
        text = _render_element(rng.choice(["p", "div"]), self._words(1, max_words))
        heading = _render_element(rng.choice(["h1", "h3", "div"]), self._words(1, 4))
        content = {
            "header": heading + rng.choice([self._links(), text]),
            "menu": self._links(),
            "sidebar": heading + self._links() + rng.choice(["", text]),
            "comments": heading
            + "".join(
                _render_element("p", self._words(3, 90))
                for _ in range(rng.randint(1, 3))
            ),
            "footer": rng.choice(["", self._links()]) + text,
        }
        return _render_element(
            rng.choice(_SEMANTIC_TAGS[section]) if declared else "div",
            content.get(section, text),
        )

    def _links(self) -> str:
        max_words = self.random.choice([2, 2, 9])
        links = [
            _render_element('a href="/"', self._words(1, max_words))
            for _ in range(self.random.randint(2, 5))
        ]
        if self.random.random() < 0.3:
            return _render_element("div", " | ".join(links))
        return _render_element(
            "ul", "".join(_render_element("li", link) for link in links)
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return generate_filler_text(self.random, min_words, max_words)


def _render_element(opening_tag: str, content: str) -> str:
    return f"<{opening_tag}>{content}</{opening_tag.split()[0]}>"


def generate_labelled_pages(count: int = 400, seed: int = 0) -> list[tuple[str, str]]:
    """Generate (html, main text) pairs."""
    rng = Random(seed)
    pages = [_PageBuilder(rng) for _ in range(count)]
    return [(page.html(), "\n".join(page.main_text)) for page in pages]
