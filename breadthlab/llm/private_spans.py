"""Propose spans of text that may be personal data, and describe them by numbers.

Fixed patterns find what is certain: e-mail addresses, IP addresses, card numbers with a
valid check digit, and international phone numbers. Wider patterns also propose disguised or
local forms and secrets such as access tokens, which may overlap; a model decides about those.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np

KINDS = ("email", "ip", "card", "phone")
#: The kinds of the wider patterns; a secret is never certain.
WIDER_KINDS = (*KINDS, "secret")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

WIDER = {
    "email": re.compile(
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}(?: ?[\[(] ?at ?[\])] ?| at )[A-Za-z0-9-]{1,63}"
        r"(?:(?: ?[\[(] ?dot ?[\])] ?| dot |\.)[A-Za-z0-9-]{2,63}){1,4}"
    ),
    "ip": re.compile(r"(?<![0-9A-Za-z.])[0-9]{1,3}(?:(?: ?[\[(]\.[\])] ?|\.)[0-9]{1,3}){3}(?![0-9A-Za-z.])"),
    "card": re.compile(r"(?<![0-9A-Za-z+])[0-9](?:[ ./-]{0,2}[0-9]){12,18}(?![0-9A-Za-z])"),
    "phone": re.compile(r"(?<![0-9A-Za-z.])[(]?[0-9](?:[ ()./-]{0,3}[0-9]){7,14}(?![0-9A-Za-z])"),
    "secret": re.compile(
        r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*[0-9])(?=[0-9_+/-]*[A-Za-z])[A-Za-z0-9_+/-]{16,}+={0,2}"
    ),
}
#: Words that announce each kind, and words that announce other numbers.
CUES = {
    "email": ("mail", "write", "contact"),
    "ip": ("ip", "host", "server", "login"),
    "card": ("card", "visa", "credit", "karte", "tarjeta", "carte"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "telefon"),
    "secret": ("token", "secret", "password", "passwd", "key", "auth", "bearer", "credential"),
    "other": (
        *("order", "version", "isbn", "invoice", "ref", "id", "number", "date", "page", "model", "serial", "price"),
        *("commit", "sha", "hash", "checksum", "build", "file", "path"),
    ),
}
BEFORE, AFTER = 30, 3


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def digits_of(text: str) -> str:
    """The digits 0 to 9 of a text."""
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, each found from its @."""
    low, at = 0, text.find("@")
    while at >= 0:
        before = text[low:at]
        start = low + len(before.rstrip(LOCAL))
        end = DOMAIN.match(text, at + 1)
        if start < at and end:
            yield start, end.end()
        low = end.end() if start < at and end else at + 1
        at = text.find("@", low)


def certain_spans(text: str) -> list[tuple[int, int, int]]:
    """What the fixed patterns find: kind (its place in KINDS), start and end, in this order."""
    found = [(0, *span) for span in emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(x.lstrip("0")) < 4 and int(x) < 256 for x in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = digits_of(match[0])
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append((2, *match.span()))
    return found + [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]


def proposed_spans(text: str) -> list[tuple[int, int, int]]:
    """What the wider patterns propose; spans of different kinds may overlap."""
    return [(kind, *m.span()) for kind, name in enumerate(WIDER_KINDS) for m in WIDER[name].finditer(text)]


def describe(text: str, span: tuple[int, int, int]) -> list[float]:
    """A span's format and context as numbers."""
    kind, start, end = span
    inside, before, after = text[start:end], text[max(0, start - BEFORE) : start].lower(), text[end : end + AFTER]
    digits, groups = digits_of(inside), re.findall(r"[0-9]+", inside)
    words = re.findall(r"[a-z]+", before)[-4:]
    cues = [float(any(word.startswith(cue) for word in words for cue in CUES[name])) for name in (*WIDER_KINDS, "other")]
    return [
        *[float(kind == k) for k in range(len(WIDER_KINDS))],
        float(len(digits)),
        float(len(inside) - len(digits)),
        float(len(groups)),
        float(len(groups[0]) if groups else 0),
        float(len(groups[-1]) if groups else 0),
        float(len({len(g) for g in groups})),
        float(len(digits) > 12 and luhn(digits)),
        float(max((int(g[:9]) for g in groups), default=0) < 256),
        *[float(inside.count(c)) for c in " -./(["],
        float(len(set(digits))),
        float(len(set(inside))),
        cues[kind],
        *cues,
        float(before[-1:] in "#$€=:/_"),
        float(after[:1] in "%$€°/_="),
    ]


class Inventor:
    """Invents numbers and addresses with the words around them; the same ones for the same seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def digits(self, count: int) -> str:
        return "".join(self.random.choice("0123456789") for _ in range(count))

    def word(self) -> str:
        return "".join(self.random.choice("abcdefghilmnoprstuvw") for _ in range(self.random.randint(2, 9)))

    def lead(self, name: str, share: float) -> str:
        """A word that announces the kind, in `share` of the cases, or any word."""
        if self.random.random() > share:
            return self.word() + " "
        return self.random.choice(CUES[name]) + self.random.choice((" ", ": ", " is ", " no. "))

    def assigned(self, name: str) -> str:
        """A word that announces the kind, and what assigns a value to it."""
        return self.random.choice(CUES[name]) + self.random.choice((' = "', '="', "=", ": ", ' "', " "))

    def code(self) -> str:
        """Digits and letters as in access tokens and checksums."""
        letters = self.random.choice(("abcdef", "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        return "a1" + "".join(self.random.choice("0123456789" + letters) for _ in range(self.random.choice((18, 30, 38, 62))))

    def personal(self) -> tuple[int, str, str]:
        """Kind, words before it, and a value that is personal."""
        kind = self.random.randrange(len(WIDER_KINDS))
        if kind == 0:
            at, dot = self.random.choice(((" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "(dot)"), (" (at) ", ".")))
            value = self.word() + at + self.word() + dot + self.random.choice(("com", "org", "net", "de"))
        elif kind == 1:
            value = self.random.choice(("[.]", "(.)")).join(str(self.random.randint(1, 255)) for _ in range(4))
        elif kind == 2:
            start = "4" + self.digits(14)
            number = next(start + d for d in "0123456789" if luhn(start + d))
            value = self.random.choice(("  ", ".", "/")).join(number[i : i + 4] for i in (0, 4, 8, 12))
        elif kind == 4:
            return kind, self.assigned("secret"), self.code()
        else:
            a, b, c = self.digits(3), self.digits(3), self.digits(4)
            value = self.random.choice((f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"0{a} {b}{c}", f"{a} {b} {c}"))
        return kind, self.lead(KINDS[kind], 0.8), value

    def other(self) -> tuple[int, str, str]:
        """No kind, words before it, and a value that is not personal."""
        form = self.random.randrange(8)
        if form == 0:
            value = self.digits(self.random.randint(8, 19))
        elif form == 1:
            value = "-".join(self.digits(self.random.randint(1, 5)) for _ in range(self.random.randint(3, 5)))
        elif form == 2:
            value = f"{self.digits(4)}-{self.digits(2)}-{self.digits(2)} {self.digits(2)}.{self.digits(2)}"
        elif form == 3:
            value = " ".join(self.digits(self.random.randint(1, 4)) for _ in range(self.random.randint(4, 7)))
        elif form == 4:
            value = f"{self.word()} at {self.word()}{self.random.choice(('.', ' dot '))}{self.word()}"
        elif form == 5:
            value = ".".join(self.digits(self.random.choice((1, 3, 4))) for _ in range(4))
        elif form == 6:
            return -1, self.assigned("other"), self.code()
        else:
            value = self.random.choice(("/", "-", "_")).join([self.word(), self.word(), self.digits(4), self.word(), self.word()])
        return -1, self.lead("other", 0.5), value


def made_examples(count: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Proposed spans in invented sentences, described, and whether each is personal.

    Personal are disguised e-mail and IP addresses, card numbers in unusual spacing, phone
    numbers in local form and announced secrets; the others are order numbers, versions, dates,
    checksums, paths, lists and prose.
    """
    made, rows, labels = Inventor(seed), [], []
    while len(rows) < count:
        kind, lead, value = made.personal() if made.random.random() < 0.5 else made.other()
        closing = '"' if lead.endswith('"') else ""
        text = f"{made.word()} {lead}{value}{closing} {made.word()}"
        start = text.rindex(value)
        for span in proposed_spans(text):
            rows.append(describe(text, span))
            labels.append(float(span[0] == kind and span[1] <= start + 1 and span[2] >= start + len(value)))
    return np.array(rows), np.array(labels)
