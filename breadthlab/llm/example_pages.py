"""Invented web pages whose main text is known, to learn from.

A page puts an article in one of the usual containers and around it, or inside it, what pages
have besides: menus, headers, sidebars, notices, adverts, forms, reader comments and footers.
"""

from __future__ import annotations

import random

MAIN = ("", "content", "post", "article-body", "entry-content", "story", "post-text", "main-content", "body-text")
#: What is not main text: the tags it comes in and its usual class names.
ASIDE = {
    "menu": ("nav div ul", "nav menu navbar navigation main-menu breadcrumb breadcrumbs top-nav links toc"),
    "header": ("header div", "header masthead site-header topbar logo branding page-header"),
    "sidebar": ("aside div section", "sidebar widget related side-column recommended more-stories popular trending tags"),
    "notice": ("div section p", "notice cookie-notice consent alert cookie-banner gdpr disclaimer warning popup modal paywall"),
    "advert": ("div aside ins section", "ad ads advert advertisement banner promo sponsored sponsor ad-slot commercial"),
    "form": ("form div section", "form search login newsletter subscribe signup contact-form search-box"),
    "comments": ("section div ol", "comments comment-list reader-comments discussion responses replies comment comments-area"),
    "footer": ("footer div", "footer site-footer copyright legal bottom colophon imprint"),
    "share": ("div ul", "share social share-buttons follow byline author-box pagination"),
}
#: Phrases that tell what a text is for, wherever in it they stand.
PHRASES = {
    "notice": ("we use cookies", "accept all cookies", "privacy policy", "subscribe to continue reading", "your consent"),
    "advert": ("buy now", "special offer", "order today", "free shipping", "limited time only", "best price", "sponsored by"),
    "form": ("enter your email", "sign up for our newsletter", "forgot your password", "log in"),
    "comments": ("thanks for sharing", "great article", "i disagree with the author", "posted by"),
    "footer": ("all rights reserved", "terms of use", "contact us"),
}
#: Words of all kinds of text, those of the phrases among them: one of these alone tells nothing.
PLAIN_WORDS = "the of and to in is that it was for on with as at by this from we you our your all not are be " * 3 + " ".join(
    phrase for phrases in PHRASES.values() for phrase in phrases
)
PLAIN_WORDS = PLAIN_WORDS.split()
SHORT_WORDS = "home about contact login register share reply subscribe cookies accept read more privacy terms rights reserved".split()


class PageMaker:
    """Makes pages with each block's text and label; the same ones for the same seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        """Invented words, as a sentence."""
        made = (
            self.random.choice(PLAIN_WORDS) if self.random.random() < 0.3
            else "".join(self.random.choice("aeiounrstlmdk") for _ in range(self.random.randint(4, 10)))
            for _ in range(self.random.randint(low, high))
        )
        return " ".join(made).capitalize()

    def paragraph(self) -> str:
        if self.random.random() < 0.15:
            short = " ".join(self.random.sample(SHORT_WORDS, self.random.randint(1, 3)))
            return self.random.choice((self.words(1, 4), short.capitalize())) + self.random.choice((".", ""))
        return " ".join(self.words(3, 14) + "." for _ in range(self.random.randint(1, 6)))

    def tagged(self, tag: str, names: str, inside: str) -> str:
        """An element with class names, an id, or neither."""
        how = self.random.choice(("class", "class", "id")) if names else ""
        return f'<{tag} {how}="{names}">{inside}</{tag}>' if how else f"<{tag}>{inside}</{tag}>"

    def aside(self, kind: str) -> str:
        """A part of the page that is not main text; its texts start with a mark."""
        tags, names = (x.split() for x in ASIDE[kind])
        tag = self.random.choice(tags)
        if kind in PHRASES and self.random.random() < 0.5:
            return self.unnamed(kind)
        named = self.random.choice(names) if tag in ("div", "ul", "ol", "section", "p", "ins") or self.random.random() < 0.4 else ""
        texts = []
        for _ in range(self.random.randint(1, 8 if kind in ("menu", "comments", "sidebar") else 3)):
            short = kind in ("menu", "share") or self.random.random() < 0.3
            text = self.random.choice((self.random.choice(SHORT_WORDS), self.words(1, 3))) if short else self.paragraph()
            texts.append("\x01" + text)
        if tag in ("ul", "ol") or kind == "menu":
            inside = "".join(f'<li><a href="#">{text}</a></li>' if kind != "comments" else f"<li>{text}</li>" for text in texts)
            inside = inside if tag in ("ul", "ol") else f"<ul>{inside}</ul>"
        elif tag in ("p", "ins") or len(texts) == 1:
            inside = " ".join(texts)
        else:
            inside = "".join(self.tagged(self.random.choice(("p", "p", "div", "h3")), "", text) for text in texts)
        return self.tagged(tag, named, inside)

    def unnamed(self, kind: str) -> str:
        """Such a part in a plain element, which only the phrases in its text tell from the article."""
        words = [word for _ in range(self.random.randint(1, 8)) for word in (self.words(3, 14) + ".").split()]
        for phrase in self.random.sample(PHRASES[kind], self.random.randint(2, len(PHRASES[kind]))):
            words.insert(self.random.randint(0, len(words)), phrase)
        return self.tagged(self.random.choice(("div", "p", "section")), "", "\x01" + " ".join(words))

    def page(self) -> str:
        """A page in which every text outside the article starts with the character 1."""
        kinds = [kind for kind in ASIDE if self.random.random() < 0.5]
        count = self.random.choice((1, 2, 3, 5, 8, 12, 20, 60))
        parts = [f"<h1>{self.words(1, 12)}</h1>"] * (self.random.random() < 0.8)
        for _ in range(count):
            tag = self.random.choice(("p",) * 8 + ("h2", "blockquote", "li", "pre"))
            parts.append(f"<{tag}>{self.paragraph() if tag != 'h2' else self.words(2, 6)}</{tag}>")
            if kinds and self.random.random() < 0.15:
                parts.append(self.aside(self.random.choice(("advert", "advert", "share", "sidebar", "notice", "notice", "form"))))
        if self.random.random() < 0.2:
            parts.append(self.aside("comments"))
        name = self.random.choice(MAIN)
        tag = self.random.choice(("article", "article", "main", "div", "section")) if name else self.random.choice(("article", "article", "main"))
        article = self.tagged(tag, name, "".join(parts))
        before = [self.aside(kind) for kind in kinds if kind in ("menu", "header", "notice", "advert", "form", "sidebar")]
        after = [self.aside(kind) for kind in kinds if kind in ("comments", "footer", "share", "sidebar", "advert", "notice")]
        inside = "".join([*before, article, *after])
        if self.random.random() < 0.4:
            inside = self.tagged("div", self.random.choice(("wrapper", "container", "page", "site", "row")), inside)
        return f"<html><body>{inside}</body></html>"
