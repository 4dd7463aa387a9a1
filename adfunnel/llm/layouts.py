"""Generates labelled synthetic HTML pages with varied layouts, for training when no labelled real pages are available.

Each page combines an article with typical boilerplate around and inside it, so its labels are known by construction.
Pages vary in how much they use semantic tags and descriptive class names or ids, and some names are misleading. The
model only uses the structure of the text, so each word is a placeholder that encodes its label.
"""

import random
from collections.abc import Callable

CONTENT_WORD, OTHER_WORD = "story", "other"

# Maps each page component to its HTML tag and the class names or ids that sites commonly use for it.
PAGE_COMPONENTS = {
    "advert": (
        "div",
        "ad ads advert advertisement advertising adverts banner promo sponsor sponsored",
    ),
    "article": ("article", "article content entry main post story"),
    "banner": ("header", "banner header masthead"),
    "comments": ("section", "comment comments replies reply"),
    "footer": ("footer", "contentinfo copyright disclaimer footer"),
    "form": ("form", "newsletter subscribe"),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs menu nav navbar navigation pagination toolbar",
    ),
    "notice": ("dialog", "alert consent cookie cookies modal notice popup"),
    "sharing": ("menu", "share sharing social"),
    "sidebar": ("aside", "complementary related sidebar widget"),
}
# Common prefixes and suffixes for those names.
AFFIXES = (
    "area",
    "bar",
    "block",
    "box",
    "container",
    "list",
    "section",
    "site",
    "slot",
    "top",
    "wrapper",
)
_ALL_CLASS_NAMES = [
    name for _, names in PAGE_COMPONENTS.values() for name in names.split()
]


def generate_synthetic_page(seed: int) -> str:
    """Generate an HTML page whose main content is all `CONTENT_WORD` and whose boilerplate is all `OTHER_WORD`."""
    return _PageGenerator(seed).page()


class _PageGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        self.tagged, self.named = self.choice([0, 0.6, 1, 1]), self.choice(
            [0, 0.6, 1, 1]
        )

    def page(self) -> str:
        if self.chance(0.05):
            return self.choice(["{}", "<p>{}</p>", "<article>{}</article>"]).format(
                self.sentences(CONTENT_WORD)
            )
        before = self.some(
            ["banner", "menu", "menu", "notice", "advert", "sidebar"], 0.4
        )
        after = self.some(
            ["sidebar", "advert", "form", "notice", "footer", "footer"], 0.4
        )
        if self.chance(0.03):
            return self.some(
                ["menu", "notice", "sidebar", "footer"], 0.7, declared=True
            )
        main_html = self.article() + self.some(
            ["sharing", "advert", "comments", "comments", "sidebar"], 0.25
        )
        if self.chance(self.tagged * 0.5):
            main_html = f"<main>{self.some(['menu', 'notice'], 0.1, declared=True)}{main_html}</main>"
        return self.wrapped(before + self.wrapped(main_html) + after)

    def article(self) -> str:
        title = f"<h1>{self.words(CONTENT_WORD, 1, 12)}</h1>" * self.chance(0.85)
        if self.chance(0.25):
            title = self.element("banner", title + self.paragraph() * self.chance(0.3))
        body = self.repeated(self.block, self.choice([1, 2, 4, 8, 12]))
        if self.chance(0.2):
            body = f'<div class="{self.name("article")}">{body}</div>'
        html = (
            title
            + body
            + self.some(["sharing", "footer", "comments"], 0.15, declared=True)
        )
        return (
            self.element("article", html, f"{self.slug()} " * self.chance(0.3))
            if self.chance(0.93)
            else html
        )

    def block(self) -> str:
        def make_item() -> str:
            return (
                self.link(CONTENT_WORD)
                if self.chance(0.2)
                else self.words(CONTENT_WORD, 1, 8)
            )

        generator_weights = {
            self.paragraph: 10,
            lambda: f'<h2 id="{self.slug() * self.chance(0.5)}">{self.words(CONTENT_WORD, 1, 6)}</h2>': 2,
            lambda: f'<section id="{self.slug()}">{self.paragraph()}{self.repeated(self.block, 2)}</section>': 2,
            lambda: f"<ul>{self.repeated(lambda: f'<li>{make_item()}', 8)}</ul>": 1,
            lambda: f"<table>{self.repeated(lambda: f'<tr><td>{make_item()}<td>{make_item()}', 3)}</table>": 1,
            lambda: "<{0}>{1}</{0}>".format(
                self.choice(["blockquote", "div", "figure", "h3", "pre"]), make_item()
            ): 2,
        }
        boilerplate = self.some(
            ["advert", "advert", "form", "menu", "notice", "sharing", "sidebar"],
            0.06,
            declared=True,
        )
        return (
            self.choices(list(generator_weights), list(generator_weights.values()))[0]()
            + boilerplate
        )

    def paragraph(self) -> str:
        tag = self.choice(["a", "a", "em", "span", "span"])
        inline_content = f'<{tag} class="{self.own_name()}" href="/">{self.words(CONTENT_WORD, 1, 4)}</{tag}>'
        boilerplate = f'<span class="{self.name(self.choice(["advert", "notice"]))}">{self.words(OTHER_WORD, 1, 9)}</span>'
        return f"<p>{self.sentences(CONTENT_WORD)} {self.choices(['', inline_content, boilerplate], [12, 2, 1])[0]}</p>"

    def some(
        self, components: list[str], probability: float, declared: bool = False
    ) -> str:
        """Render each component with the given probability.

        `declared` forces an identifying tag or name, since only markup distinguishes boilerplate inside an article.
        """
        return "".join(
            self.element(name, self.filling(name), "", declared)
            for name in components
            if self.chance(probability)
        )

    def filling(self, component: str) -> str:
        def make_comment() -> str:
            tag = self.choice(["div", "li", "article" if self.tagged else "div"])
            byline = f"<div>{self.words(OTHER_WORD, 1, 4)}</div>" * self.chance(0.5)
            return (
                f"<{tag}>{byline}<p>{self.sentences(OTHER_WORD)}</p></{tag}>"
                if self.chance(0.7)
                else paragraph
            )

        links = f"<ul>{self.repeated(lambda: f'<li>{self.link(OTHER_WORD)}', 6)}</ul>"
        line = self.words(OTHER_WORD, 1, 14) + "." * self.chance(0.5)
        paragraph = f"<p>{self.sentences(OTHER_WORD)}</p>"
        heading = "<{0}>{1}</{0}>".format(
            self.choice(["h2", "h3"]), OTHER_WORD
        ) * self.chance(0.5)
        variants = {
            "banner": [
                line,
                links,
                f"<h1>{OTHER_WORD}</h1>",
                f"<h1>{OTHER_WORD}</h1>{links}",
            ],
            "comments": [heading + self.repeated(make_comment, 6)],
            "menu": [links, links, self.link(OTHER_WORD), line],
            "sharing": [links, self.link(OTHER_WORD), line],
            "sidebar": [
                heading + links,
                heading + paragraph,
                heading + paragraph * 2 + links,
            ],
        }
        return self.choice(
            variants.get(
                component,
                [line, line, f"<p>{line}</p>", paragraph, f"<p>{line}</p>{links}"],
            )
        )

    def element(
        self,
        component: str,
        inner_html: str,
        extra_names: str = "",
        declared: bool = False,
    ) -> str:
        tag = (
            PAGE_COMPONENTS[component][0]
            if self.chance(self.tagged * (0.9 if component == "article" else 0.6))
            else "div"
        )
        is_named = self.chance(self.named) or (declared and tag in ("div", "section"))
        name = (
            self.name(component)
            if is_named and (declared or self.chance(0.8))
            else self.own_name() * is_named
        )
        if tag == "div" and name and "<" not in inner_html:
            tag = self.choice(["div", "div", "ins", "p", "span"])
        return f'<{tag} {self.choice(["class", "class", "id"])}="{extra_names}{name}">{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        return (
            f'<div class="{self.slug() * bool(self.named)}">{inner_html}</div>'
            if self.chance(0.3)
            else inner_html
        )

    def name(self, component: str) -> str:
        words = [
            self.choice(PAGE_COMPONENTS[component][1].split()),
            *self.sample(AFFIXES, self.chance(0.3)),
        ]
        return "-".join(self.sample(words, len(words)))

    def own_name(self) -> str:
        return "".join(self.choices("abcdefghijklmnopqrstuvwxyz", k=6))

    def slug(self) -> str:
        """Generate a category or heading slug, which may contain a component name by coincidence."""
        return "-".join(
            self.sample(
                [self.choice(_ALL_CLASS_NAMES), self.own_name(), self.own_name()], 2
            )
        )

    def link(self, word: str) -> str:
        return f'<a href="/">{self.words(word, 1, 5)}</a>'

    def sentences(self, word: str) -> str:
        return self.words(
            word, 1, self.choice([4, 20, 60, 60, 250])
        ) + "." * self.chance(0.9)

    def words(self, word: str, min_count: int, max_count: int) -> str:
        return " ".join([word] * self.randint(min_count, max_count))

    def repeated(self, generate: Callable[[], str], max_count: int) -> str:
        return "".join(generate() for _ in range(self.randint(1, max_count)))

    def chance(self, probability: float) -> bool:
        return self.random() < probability
