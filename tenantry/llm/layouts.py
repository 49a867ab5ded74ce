"""Synthetic HTML pages with known main content, in a variety of layouts.

Crawled pages only provide labels where the markup is semantic. Synthetic pages are also labelled where
it is not, so the block classifier learns to use link density, text length and neighbouring blocks.
"""

from random import Random
from string import ascii_lowercase

from tenantry.llm.markup import REGIONS

# Typical phrases for each boilerplate region.
_STOCK_PHRASES = {
    "notice": [
        "We use cookies to improve your experience.",
        "By continuing you accept our privacy policy.",
    ],
    "advert": ["Advertisement", "Sponsored:", "Buy now and save!"],
    "form": ["Subscribe to our newsletter", "Your email address", "Sign in"],
    "comments": ["Comments", "Leave a reply", "Reader comments"],
    "sidebar": ["Related articles", "Most read", "About us"],
    "footer": ["© All rights reserved.", "Copyright · Terms · Privacy · Contact"],
}
# Relative sampling weights for each kind of article part.
_ARTICLE_PART_WEIGHTS = {
    "prose": 24,
    "link": 3,
    "heading": 2,
    "list": 1,
    "table": 1,
    "quote": 1,
    "insert": 3,
    "sharing": 1,
}


class SyntheticPage:
    """A randomly generated page: ``html`` holds its markup and ``main`` the text of its main content blocks."""

    def __init__(self, seed: int):
        self._random = random = Random(seed)
        self._vocabulary = [
            "".join(random.choices(ascii_lowercase, k=random.randint(2, 9)))
            for _ in range(60)
        ]
        # Probabilities that a region uses semantic markup and stock phrases, respectively.
        self._telling = random.choice([0.0, 0.0, 0.5, 1.0, 1.0])
        self._typical = random.choice([0.0, 0.8])
        self.main: set[str] = set()
        region_prob = random.choice([0.0, 0.4, 0.7, 0.7, 0.9, 0.9])
        before = self._some(
            ["notice", "header", "menu", "advert"], region_prob
        ) + self._some(["sidebar"], region_prob / 3)
        after = self._some(
            ["sharing", "comments", "form", "sidebar"], region_prob * 0.7
        )
        middle = self._wrapped(self._article() + after)
        closing = self._some(
            ["advert", "notice", "hidden"], region_prob / 4
        ) + self._some(["footer"], region_prob)
        body = self._wrapped(before + middle + closing)
        self.html = (
            f"<html><body>{body}</body></html>" if random.random() < 0.8 else body
        )

    def _words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self._random.random())
        return " ".join(self._random.choices(self._vocabulary, k=count)).capitalize()

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + self._random.choice(
            [".", ".", ".", "?", ""]
        )

    def _links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self._words(1, max_words)}</a>'
            for _ in range(self._random.randint(2, 6))
        ]
        if self._random.random() < 0.4:
            return self._random.choice([" ", " | "]).join(links)
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def _wrapped(self, html: str) -> str:
        wrappers = [
            "{}",
            "{}",
            "<div>{}</div>",
            "<div><div>{}</div></div>",
            "<table><tr><td>{}</td></tr></table>",
        ]
        if self._telling:
            wrappers += ["<main>{}</main>", '<div id="content">{}</div>']
        return self._random.choice(wrappers).format(html)

    def _marked(self, region: str, html: str, is_semantic: bool) -> str:
        tags, class_names = (names.split() for names in REGIONS[region])
        if is_semantic and tags and self._random.random() < 0.5:
            tag = self._random.choice(tags) if region == "content" else tags[0]
            return f"<{tag}>{html}</{tag}>"
        tag = self._random.choice(["div", "div", "section"])
        return f'<{tag} class="{self._random.choice(class_names) if is_semantic else "box"}">{html}</{tag}>'

    def _some(self, regions: list[str], probability: float) -> str:
        sampled = [region for region in regions if self._random.random() < probability]
        return "".join(
            self._region(
                name, name == "hidden" or self._random.random() < self._telling
            )
            for name in sampled
        )

    def _region(self, region: str, is_semantic: bool) -> str:
        random = self._random
        use_stock_phrase = region in _STOCK_PHRASES and random.random() < self._typical
        phrase = random.choice(
            _STOCK_PHRASES[region] if use_stock_phrase else ["", self._words(1, 3)]
        )
        if region == "hidden" or is_semantic and random.random() < 0.35:
            tags = random.choices(
                ["p", "p", "div", "span", "h2", "li", "blockquote"],
                k=random.randint(1, 3),
            )
            html = "".join(f"<{tag}>{self._prose(2, 150)}</{tag}>" for tag in tags)
        elif region in ("menu", "sharing"):
            html = self._links(2)
        elif region == "header":
            html = random.choice(
                ["<h1>{}</h1>", '<a href="/">{}</a>', "<div>{}</div>"]
            ).format(self._words(1, 3))
        elif region == "sidebar":
            html = f"<h3>{phrase}</h3>{self._links(9)}" + random.choice(
                ["", f"<p>{self._prose(5, 25)}</p>"]
            )
        elif region == "form":
            html = f"<p>{phrase}</p><label>{self._words(1, 3)}</label><input><button>{self._words(1, 2)}</button>"
        elif region == "comments":
            templates = [
                "<div><b>{}</b><p>{}</p></div>",
                "<div><b>{}</b> {}</div>",
                "<div><p>{} {}</p></div>",
            ]
            template = random.choice(
                [*templates, "<article><h4>{}</h4><p>{}</p></article>"]
                if is_semantic
                else templates
            )
            verb = random.choice([" says:", " wrote:"]) if use_stock_phrase else ""
            posts = [
                template.format(self._words(1, 2) + verb, self._prose(4, 60))
                for _ in range(random.randint(1, 4))
            ]
            html = f"<h3>{phrase}</h3>{''.join(posts)}"
        else:
            html = random.choice(
                ["{} {}", "<p>{} {}</p>", '{} <a href="/">{}</a>']
            ).format(phrase, self._prose(2, 30))
            extra = (
                self._links(2)
                if region == "footer"
                else f"<button>{self._words(1, 2)}</button>"
            )
            html += random.choice(["", extra])
        return self._marked(region, html, is_semantic)

    def _main(self, tag: str, text: str, link: str = "") -> str:
        self.main.add(f"{link} {text}".strip())
        return f'<{tag}><a href="/">{link}</a> {text}</{tag}>'

    def _article(self) -> str:
        random = self._random
        if random.random() < 0.03:
            return ""
        is_semantic = random.random() < self._telling * 0.85
        if random.random() < 0.08:
            single_block = self._main(
                random.choice(["span", "p"]),
                self._prose(1 if self._telling == 1 else 30, 200),
            )
            return (
                self._marked("content", single_block, is_semantic)
                if random.random() < 0.5
                else single_block
            )
        paragraph_tag = random.choice(["p", "p", "p", "div"])
        kinds = random.choices(
            [*_ARTICLE_PART_WEIGHTS],
            [*_ARTICLE_PART_WEIGHTS.values()],
            k=random.choice([0, 1, 3, 5, 8, 14]),
        )
        parts = [
            self._article_part(kind, paragraph_tag, is_semantic)
            for kind in ["prose", *kinds]
        ]
        html = (
            "".join(parts) if random.random() < 0.7 else f"<div>{''.join(parts)}</div>"
        )
        if random.random() < 0.8:
            in_header = is_semantic and random.random() < 0.25
            headline = self._main(
                "h1" if in_header else random.choice(["h1", "h1", "h2"]),
                self._prose(1, 14),
            )
            byline = random.choice(["", f"<p>{self._words(2, 8)}</p>"])
            html = (
                self._marked("header", headline + byline, True)
                if in_header
                else headline
            ) + html
        return (
            self._marked("content", html, is_semantic)
            if is_semantic or random.random() < 0.85
            else html
        )

    def _article_part(self, kind: int, paragraph_tag: str, is_semantic: bool) -> str:
        random = self._random
        match kind:
            case "prose":
                return self._main(
                    paragraph_tag, self._prose(random.choice([1, 15, 15]), 200)
                )
            case "link":
                return self._main(
                    paragraph_tag,
                    self._prose(1 if is_semantic else 15, 100),
                    link=self._words(1, 6),
                )
            case "heading":
                return self._main(
                    random.choice(["h2", "h3", "h4", "figcaption"]), self._words(1, 8)
                )
            case "list":
                tag, item_tag = random.choice(
                    [("ul", "li"), ("ol", "li"), ("dl", "dd")]
                )
                return f"<{tag}>{''.join(self._main(item_tag, self._prose(1, 20)) for _ in range(3))}</{tag}>"
            case "table":
                cells = "".join(
                    self._main(cell_tag, self._words(1, 4))
                    for cell_tag in ("th", "td", "td")
                )
                return f"<table><tbody><tr>{cells}</tr></tbody></table>"
            case "quote":
                tag = random.choice(["blockquote", "section", "pre"])
                return f"<{tag}>{self._main(random.choice(['p', 'span']), self._prose(3, 60))}</{tag}>"
            case "insert":
                boilerplate_regions = [
                    region for region in REGIONS if region not in ("content", "header")
                ]
                return (
                    self._region(random.choice(boilerplate_regions), True)
                    if self._telling
                    else ""
                )
            case _:
                return "" if is_semantic else self._region("sharing", False)
