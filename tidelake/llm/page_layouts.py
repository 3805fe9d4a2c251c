"""Make pages whose article is known, to teach a labeller of text blocks what surrounds articles.

Real pages seldom say which of their text is the article. Here texts are laid out anew in the ways
that page authors use: parts around the article are told by element names, classes and ids, by
their wording, or only by their links and place.
"""

from __future__ import annotations

import html
import random

#: Element names, and words of classes and ids, that tell what a part of a page is.
PARTS = {
    "menu": "nav menu navigation navbar breadcrumb breadcrumbs pagination toc",
    "header": "header masthead topbar branding logo",
    "footer": "footer copyright colophon imprint legal",
    "sidebar": "aside sidebar related widget recommended popular trending teaser",
    "notice": "notice cookie cookies consent alert popup modal dialog gdpr privacy warning paywall",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner",
    "form": "form search newsletter subscribe subscription login signup contact",
    "comments": "comments comment discussion reply replies responses respond feedback reviews",
    "share": "share sharing social follow tags",
}
ARTICLE = "article main content post entry story text body".split()
NEUTRAL = "wrapper container inner outer page site row column section block box area left right top bottom first primary".split()
ELEMENTS = {"nav", "menu", "header", "footer", "aside", "dialog", "form", "search"}
#: How such parts often begin or read. The article's own words come from the caller's texts.
WORDING = {
    "header": ["Welcome", "Your daily source", "Skip to content", "Log in"],
    "footer": ["© 2024", "All rights reserved.", "Terms of use · Privacy · Contact", "Powered by"],
    "sidebar": ["Related", "Most read", "You may also like", "Latest posts"],
    "notice": ["We use cookies to improve this site.", "By continuing you accept our privacy policy.", "Accept all", "Please enable JavaScript."],
    "advert": ["Advertisement", "Sponsored", "Buy now and save!", "Special offer"],
    "form": ["Your email address", "Subscribe to our newsletter", "Search", "Send", "Sign up"],
    "comments": ["Comments", "3 comments", "Reply", "Leave a comment", "says:"],
    "share": ["Share", "Share this", "Follow us", "Tags:"],
}


class Layout:
    """One page in the making: its source so far, and where in it the article's parts lie."""

    def __init__(self, rng: random.Random, texts: list[str]):
        self.rng, self.texts = rng, texts
        self.source, self.size, self.article = [], 0, []

    def add(self, source: str, article: bool = False) -> None:
        if article:
            self.article.append((self.size, self.size + len(source)))
        self.source.append(source)
        self.size += len(source)

    def text(self, words: int = 0) -> str:
        text = self.rng.choice(self.texts)
        return html.escape(" ".join(text.split()[:words]) if words else text, quote=False)

    def opening(self, names: list[str]) -> tuple[str, str]:
        """An element called one of ``names``, by itself or in its class or id, and its end."""
        rng, name = self.rng, self.rng.choice(names)
        element = name if name in ELEMENTS | {"article", "main"} and rng.random() < 0.7 else rng.choice(["div", "div", "section"])
        if element == name and rng.random() < 0.6:
            return f"<{element}>", f"</{element}>"
        words = [name] + rng.sample(NEUTRAL, rng.choice([0, 0, 1, 1, 2])) + ["".join(rng.choices("bcdfgklmnoprstu", k=5))] * (rng.random() < 0.3)
        rng.shuffle(words)
        return f'<{element} {rng.choice(["class", "class", "id"])}="{rng.choice("- _").join(words)}">', f"</{element}>"

    def links(self, count: int, plain: float = 0) -> None:
        items = [self.text(self.rng.randint(1, 3)) for _ in range(count)]
        if self.rng.random() >= plain:  # the entry of the page itself often isn't a link
            here = self.rng.choice([-1, self.rng.randrange(count)])
            items = [x if i == here else f'<a href="/{i}">{x}</a>' for i, x in enumerate(items)]
        style = self.rng.choice(["list", "list", "line", "blocks"])
        if style == "list":
            self.add("<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>")
        else:
            self.add(" | ".join(items) if style == "line" else "".join(f"<div>{x}</div>" for x in items))

    def part(self, kind: str, named: bool = True) -> None:
        """A part that isn't the article; one without a name is told by its links alone."""
        rng = self.rng
        start, end = self.opening(PARTS[kind].split()) if named else ("<div>", "</div>")
        self.add(start)
        if kind == "menu" or not named:
            self.links(rng.randint(1 if named else 2, 9), 0.1 * named)
        else:
            for _ in range(rng.randint(1, 4)):
                say = rng.choice(WORDING[kind]) if rng.random() < 0.5 else self.text(rng.choice([0, 3, 10]))
                if kind == "form":
                    say = f"<label>{say}</label><input name=x><button>{rng.choice(WORDING[kind])}</button>"
                element = rng.choice(["p", "p", "div", "h3", "span", "li", "h2"])
                if kind == "comments" and rng.random() < 0.5:
                    say, element = f"<p>{say}</p>", rng.choice(["div class=comment", "article", "li"])
                self.add(f"<{element}>{say}</{element.split()[0]}>" if rng.random() < 0.8 else say)
            if kind in ("header", "footer", "sidebar", "share") and rng.random() < 0.5:
                self.links(rng.randint(1, 5))
        self.add(end)

    def paragraphs(self, extras: list[str]) -> None:
        """The article's own blocks, with other parts among or after them."""
        rng = self.rng
        if rng.random() < 0.7:
            title = f"<h1>{self.text(12)}</h1>"
            self.add(f"<header>{title}</header>" if rng.random() < 0.15 else title, True)
        for i in range(rng.choice([1, 2, 3, 5, 8, 12])):
            style, text = rng.random(), self.text(rng.choice([0, 0, 0, 1, 5]))
            if style < 0.7:
                self.add(rng.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<div>{}</div>"]).format(text), True)
            elif style < 0.8:
                self.add(f"<h2>{self.text(6)}</h2><p>{text}</p>", True)
            elif style < 0.9:
                self.add("<ul>" + "".join(f"<li>{self.text(8)}</li>" for _ in range(3)) + "</ul>", True)
            else:
                self.add(rng.choice(["<blockquote>{}</blockquote>", "<pre>{}</pre>", '<p>{} <a href="/x">more</a> and on.</p>', "<table><tr><td>{}</td><td>7</td></tr></table>"]).format(text), True)
            if extras and rng.random() < 0.4:
                self.part(extras.pop())
        for kind in extras:
            self.part(kind)


def make_page(rng: random.Random, texts: list[str]) -> tuple[str, list[tuple[int, int]]]:
    """The source of a page made of ``texts``, and the ranges of it that hold the article."""
    page, kinds = Layout(rng, texts), list(PARTS)
    if rng.random() < 0.2:  # nothing but the article, or but a text or two
        if rng.random() < 0.4:
            page.paragraphs([])
        else:
            style = rng.choice(["{}<hr>", "<p>{}</p>", "<body>{}<p>", "<html><body><p>{}</p>", "<div>{}</div>", "<body><div>{}</div>"])
            for _ in range(rng.choice([1, 1, 2, 3])):
                page.add(style.format(page.text(rng.choice([0, 1, 2, 4, 9]))), True)
        return "".join(page.source), page.article
    page.add("<!DOCTYPE html><html><head><title>x</title></head><body>")
    wrappers = [page.opening(NEUTRAL) for _ in range(rng.choice([0, 0, 1, 2]))]
    page.add("".join(start for start, _ in wrappers))
    before, after = (rng.sample(kinds, rng.randint(0, 4)) for _ in range(2))
    named = rng.random() < 0.9
    for kind in before:
        page.part(kind, named)
    start, end = page.opening(ARTICLE) if rng.random() < 0.8 else rng.choice([("<div>", "</div>"), ("", "")])
    page.add(start)
    page.paragraphs(rng.choices(kinds, k=rng.choice([0, 0, 1, 2, 4])))
    page.add(end)
    for kind in after:
        page.part(kind, named)
    page.add("".join(end for _, end in wrappers) + "</body></html>" * (rng.random() < 0.9))
    return "".join(page.source), page.article
