"""Finding personal data: spans of known shape, and spans that a classifier selects.

E-mail addresses, IP addresses, payment cards and international phone numbers
have a shape and checks that settle the matter. Local phone numbers, identity
and bank account numbers and spelled-out addresses don't: the same digits can
be an order number. For these, loose patterns propose spans, which may overlap,
and boosted trees judge each by its format and by the words before it.
"""

from __future__ import annotations

import random
import re
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncbridge.llm import boosting
from syncbridge.llm.texts import each_text

KINDS = ("email", "ip", "card", "phone")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Loose patterns for everything else, by the kind of span they propose.
PROPOSALS = {
    "local_phone": re.compile(r"(?<![0-9A-Za-z+.-])\(?[0-9]{2,5}\)?(?:[\x20/.-]{1,2}[0-9]{2,8}){1,4}(?![0-9A-Za-z])"),
    "identity": re.compile(r"(?<![0-9A-Za-z-])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![0-9A-Za-z-])"),
    "account": re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"),
    # From behind the name on. Spaces follow all of the dots or none, so that the next sentence stays out.
    "hidden_email": re.compile(r"(?<=[A-Za-z0-9._%+-])\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[A-Za-z0-9-]{1,63}"
                               r"(?:(?:\x20?(?:\.|(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?)[A-Za-z]{2,63})+|(?:\x20?\.\x20[A-Za-z]{2,63})+)"),
}
NAMES = tuple(PROPOSALS)
HINTS = re.compile(r"(?:phone|tel|call|mobile|cell|fax|contact|ssn|social|passport|iban|account|bank|mail|write|reach)\W*(?:\w+\W+)?$", re.I)
OTHER_NUMBERS = re.compile(r"(?:order|invoice|version|isbn|no|number|part|page|item|since|from|until|date|between|ref|price|art)\W*(?:\w+\W+)?$", re.I)
CONTEXT = 32

EXAMPLES = 3000
PRECISION = 0.98


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _addresses(text: str, domain: re.Pattern) -> list[tuple[int, int]]:
    """Spans of a name and the domain behind it; searching for the domain first keeps long texts cheap."""
    spans, free = [], 0
    for match in domain.finditer(text):
        start = match.start()
        while start > free and text[start - 1] in EMAIL_NAME:
            start -= 1
        if start < match.start():
            spans.append((start, match.end()))
            free = match.end()
    return spans


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the kinds with a settled shape, by kind and start; matches that fail a check are passed over."""
    spans = []
    if "@" in text:
        spans += [("email", *span) for span in _addresses(text, EMAIL_DOMAIN)]
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.group().split(".")):
            spans.append(("ip", match.start(), match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16 and 16 <= len(digits := _digits(match.group())) <= 19 and _luhn(digits):
            spans.append(("card", match.start(), match.end()))
    if "+" in text:
        spans += [("phone", match.start(), match.end()) for match in PHONE.finditer(text)
                  if 8 <= len(_digits(match.group())) <= 15]
    return spans


def proposals(text: str) -> list[tuple[str, int, int]]:
    """Every span that may be personal data; the kinds may overlap each other."""
    return [(kind, *span) for kind, pattern in PROPOSALS.items()
            for span in (_addresses(text, pattern) if kind == "hidden_email" else map(re.Match.span, pattern.finditer(text)))]


def features(text: str, kind: str, start: int, end: int) -> list[float]:
    """The format of a proposed span, and what stands before it."""
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    digits = _digits(span)
    groups = re.findall("[0-9]+", span)
    remainder = 0
    if kind == "account":
        packed = span.replace(" ", "")
        remainder = int("".join(str(int(c, 36)) for c in packed[4:] + packed[:4])) % 97
    return [NAMES.index(kind), len(digits), len(groups), max(map(len, groups), default=0), len(groups[-1]) if groups else 0,
            "(" in span, "." in span, "/" in span, "-" in span, " " in span, span.count("dot"), remainder == 1,
            "[" in span, ". " in span, " at " in span,
            bool(HINTS.search(before)), bool(OTHER_NUMBERS.search(before)), 1900 <= int((groups or ["0"])[0][:9]) <= 2100]


def examples(count: int = EXAMPLES, seed: int = 7) -> list[tuple[str, str, int, int, int]]:
    """Labelled spans to learn from: values of many formats, each after a phrase that fits it or after none."""
    draw = random.Random(seed)

    def number(size: int) -> str:
        return "".join(draw.choice("0123456789") for _ in range(size))

    def word() -> str:
        return "".join(draw.choice("aeiourstlnmd") for _ in range(draw.randint(2, 8)))

    def iban() -> str:
        body = number(18)
        return f"DE{98 - int(body + '131400') % 97:02d}{body}"

    def hidden() -> str:
        at, dot = draw.choice((" (at) ", "(at)", "[at]", " at ")), draw.choice((".", " dot ", " (dot) ", "(dot)", "[dot]"))
        return f"{word()}{at}{word()}{dot}{draw.choice(('com', 'org', 'net'))}"

    personal = {
        "Call ": lambda: f"({number(3)}) {number(3)}-{number(4)}", "Phone: ": lambda: f"{number(3)}-{number(3)}-{number(4)}",
        "Tel. ": lambda: f"0{number(2)}/{number(7)}", "mobile ": lambda: f"0{number(3)} {number(3)} {number(4)}",
        "SSN ": lambda: f"{number(3)}-{number(2)}-{number(4)}", "account ": iban,
        "mail ": lambda: f"{word()}.{word()} (at) {word()}.com", "write to ": hidden}
    others = {
        "order ": lambda: f"{number(3)}-{number(3)}-{number(4)}", "invoice no. ": lambda: f"{number(3)}-{number(2)}-{number(4)}",
        "on ": lambda: f"20{number(2)}-0{draw.randint(1, 9)}-1{number(1)}", "since ": lambda: f"1{number(1)}.0{draw.randint(1, 9)}.19{number(2)}",
        "version ": lambda: f"{number(2)}.{number(2)}.{number(3)}", "between ": lambda: f"19{number(2)}-20{number(2)}",
        "ISBN ": lambda: f"978-{number(2)}-{number(5)}-{number(2)}", "price ": lambda: f"{number(3)}.{number(2)}",
        "part ": lambda: f"AB{number(2)} {number(4)} {number(4)}", "table ": lambda: " ".join(number(draw.randint(2, 4)) for _ in range(4)),
        "look ": lambda: f"{word()} at {word()}{draw.choice(('. ' + word(), '. ' + word().title(), '.com'))}"}
    found = []
    while len(found) < count:
        label = draw.random() < 0.5
        cue, value = draw.choice(list((personal if label else others).items()))
        # Now and then the phrase is missing, as it is in running text.
        lead = word() + " " + (cue if draw.random() < 0.8 else "")
        text = f"{lead}{value()} {word()}"
        found += [(text, kind, start, end, int(label)) for kind, start, end in proposals(text) if start >= len(lead) - 1]
    return found[:count]


@cache
def trained(count: int = EXAMPLES, precision: float = PRECISION) -> tuple[boosting.BoostedTrees, dict[str, float]]:
    """The classifier and, per kind, the lowest probability at which ``precision`` holds on examples kept apart."""
    def table(rows):
        return np.array([features(*row[:4]) for row in rows], float), np.array([row[4] for row in rows], float)

    model = boosting.fit(*table(examples(count)), trees=30)
    held = examples(count, seed=8)
    rows, labels = table(held)
    scores, thresholds = model.probability(rows), {}
    for kind in NAMES:
        own = np.array([row[1] == kind for row in held])
        order = np.argsort(-scores[own], kind="stable")
        right = np.cumsum(labels[own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        thresholds[kind] = max(0.5, float(scores[own][order][good[-1]])) if len(good) else 2.0
    return model, thresholds


def personal_spans(text: str, model: boosting.BoostedTrees, thresholds: dict[str, float]) -> list[tuple[str, int, int]]:
    """Known spans, then selected ones; of proposals that overlap, the most probable stays."""
    known = known_spans(text)
    proposed = proposals(text)
    if not proposed:
        return known
    scores = model.probability(np.array([features(text, *span) for span in proposed], float))
    taken, chosen = [(start, end) for _, start, end in known], []
    for score, span in sorted(zip(scores, proposed), key=lambda x: (-x[0], x[1][1], x[1])):
        if score >= thresholds[span[0]] and all(span[2] <= start or end <= span[1] for start, end in taken):
            taken.append(span[1:])
            chosen.append(span)
    return known + sorted(chosen, key=lambda span: (NAMES.index(span[0]), span[1]))


def personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``known`` and ``selected`` spans as ``kind:start:end`` joined by commas, and counts by known kind.

    Positions count code points from 0, the end is exclusive. A null or empty text
    has none. The classifier learns from ``EXAMPLES`` made-up rows where this is called.
    """
    model, thresholds = trained()

    def one(text: str) -> tuple:
        spans = personal_spans(text, model, thresholds)
        known = [span for span in spans if span[0] in KINDS]
        written = [",".join(f"{kind}:{start}:{end}" for kind, start, end in part) for part in (known, spans[len(known):])]
        return (*(sum(span[0] == kind for span in known) for kind in KINDS), *written)

    fields = ", ".join(f"n_{kind} bigint" for kind in KINDS) + ", known string, selected string"
    return each_text(docs, lambda: one, fields, id_col=id_col, text_col=text_col)


def personal_data_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """As :func:`personal_data`, with the SHA-256 of the known spans and all spans in one list."""
    found = personal_data(docs, id_col=id_col, text_col=text_col)
    every = F.concat_ws(",", *[F.when(F.col(name) != "", F.col(name)) for name in ("known", "selected")])
    return found.select(id_col, *[f"n_{kind}" for kind in KINDS], F.sha2("known", 256).alias("base_sha256"), every.alias("spans"))
