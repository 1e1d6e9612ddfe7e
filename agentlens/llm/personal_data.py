"""Personal data in documents: strict patterns, and a semi-Markov conditional random field for what they leave.

The patterns find e-mail addresses, IP addresses, card numbers and phone numbers that stand alone. Where numbers stand side by
side, or a phone number is written without its country, a pattern can't say where one ends or what it is. There, a model
scores whole candidate spans by what they are as a whole (their digits, groups and check digit), and dynamic programming
chooses the spans and their kinds together.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agentlens.llm.secret_scan import SPANS, SPANS_ARROW, mask_spans

KINDS = ("email", "ip", "card", "phone")
#: An address is what stands around an "@": the signs of its name, and its domain.
NAME_SIGNS = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+){3}"),
    "card": re.compile(r"[0-9]([ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
#: Numbers and what may join them, with at least seven digits: where the model looks.
FIELD = re.compile(r"[+(]?[0-9](?:[ ().,;:/-]{0,3}[0-9]){6,}")
TOKEN = re.compile(r"[0-9]+|[^0-9]")
#: The longest span in tokens (runs of digits, and single signs), and how many tokens' spans are scored at a time.
MOST_TOKENS, SCORED_TOKENS = 16, 200
#: Made-up fields that the model is fitted to, how often each is used, and the step.
EXAMPLES, PASSES, STEP = 1500, 6, 0.3


def personal_spans():
    """A function of a string column that gives its personal data: `kind`, `start`, `end` (code points, end exclusive), `strict`.

    Sorted by start, then in the order of KINDS. `strict` spans are the valid matches of the patterns, leftmost first; the
    others are the model's, are valid too, and overlap no strict one. A null text gives an empty list.
    """
    kind = SPANS.replace("end: bigint", "end: bigint, strict: boolean")
    arrow = pa.list_(pa.struct([*SPANS_ARROW.value_type, ("strict", pa.bool_())]))
    weights = fitted_weights()

    @F.arrow_udf(kind)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([_spans(x.as_py() or "", weights) for x in texts], arrow)

    return spans


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Put `[kind]` in the place of personal data in `text`. Other columns stay, and so does a null text."""
    return docs.withColumn("text", mask_spans()("text", personal_spans()("text")))


def valid(kind: str, text: str) -> bool:
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = [x.lstrip("0") for x in text.split(".")]
        return len(parts) == 4 and all(len(x) < 4 and int(x or 0) <= 255 for x in parts)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return kind == "phone" and 10 <= len(digits) <= 15


def _luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = sum(sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _spans(text: str, weights: np.ndarray) -> list[dict]:
    found = [(a, KINDS.index("email"), b, True) for a, b in _addresses(text)]
    for kind, pattern in PATTERNS.items():
        matches = (m for m in pattern.finditer(text) if len(m[0]) > 6 and valid(kind, m[0]))
        found += [(m.start(), KINDS.index(kind), m.end(), True) for m in matches]
    strict = sorted((a, b) for a, _, b, _ in found)
    for field in FIELD.finditer(text):
        start, end = field.span()
        free, at = [], start
        for a, b in strict:
            if b > start and a < end:
                free.append((at, a))
                at = max(at, b)
        for a, b in [*free, (at, end)]:
            found += [(x, KINDS.index(kind), y, False) for x, y, kind in _decided(text, a, b, weights)]
    return [{"kind": KINDS[k], "start": a, "end": b, "strict": s} for a, k, b, s in sorted(found)]


def _addresses(text: str) -> Iterator[tuple[int, int]]:
    """The e-mail addresses, leftmost first, in a time in proportion to the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        before, domain = text[done:at], DOMAIN.match(text, at + 1)
        start, done = done + len(before.rstrip(NAME_SIGNS)), at + 1
        if domain and start < at:
            yield start, (done := domain.end())
        at = text.find("@", done)


def _decided(text: str, start: int, end: int, weights: np.ndarray) -> Iterator[tuple[int, int, str]]:
    """The model's spans in a part of a text. Scores are taken piece by piece, which bounds memory; the choice is over the whole part."""
    tokens = [m.span() for m in TOKEN.finditer(text, start, end)] if end - start > 6 else []
    spans, scores = [], []
    for k in range(0, len(tokens), SCORED_TOKENS):
        if candidates := _candidates(text, tokens, k, k + SCORED_TOKENS):
            spans += [x[:2] for x in candidates]
            scores.append(np.array([x for *_, x in candidates]) @ weights.T)
    if spans:
        for i, kind in _best(len(tokens), spans, np.concatenate(scores)):
            a, b = tokens[spans[i][0]][0], tokens[spans[i][1] - 1][1]
            if valid(KINDS[kind], text[a:b]):
                yield a, b, KINDS[kind]


def _candidates(text: str, tokens: list[tuple[int, int]], start: int = 0, stop: int | None = None) -> list[tuple[int, int, np.ndarray]]:
    """First token, end and features of each span that may be an entity: it ends with a digit and has seven or more.

    Only spans whose first token is one of `start` to `stop` are listed; they may end behind it.
    """
    found = []
    for i, (a, _) in enumerate(tokens[start:stop], start):
        if not (text[a].isdigit() or text[a] in "+("):
            continue
        digits = 0
        for j in range(i, min(len(tokens), i + MOST_TOKENS)):
            first, last = tokens[j]
            if text[first].isdigit():
                digits += last - first
                if digits > 19:
                    break
                if digits >= 7:
                    found.append((i, j + 1, _features(text, a, last, digits)))
    return found


def _features(text: str, a: int, b: int, digits: int) -> np.ndarray:
    """What a span is as a whole, and what stands beside it."""
    span = text[a:b]
    groups, signs = re.findall("[0-9]+", span), set(re.findall("[^0-9]", span))
    sizes = [len(x) for x in groups]
    dotted = len(groups) == 4 and signs == {"."} and all(int(x) <= 255 for x in groups)
    return np.array(
        [
            1,
            14 <= digits <= 19,
            14 <= digits <= 19 and _luhn("".join(groups)),
            10 <= digits <= 13,
            digits < 10,
            dotted,
            span[0] == "+",
            span[0] == "(" and ")" in span,
            len(groups) == 1,
            len(signs - set("+()")) > 1 and "(" not in signs,
            bool(signs & set(",;:/")),
            set(sizes[:-1]) == {4},
            len(groups) > 1 and set(sizes[-3:]) <= {3, 4} and 3 in sizes,
            max(sizes) > 4 and len(groups) > 1,
            min(sizes) < 3,
            text[a - 2 : a].strip()[-1:].isdigit() if a else False,
            text[b : b + 2].strip()[:1].isdigit(),
            text[b : b + 1] in tuple("-./:"),
            text[max(a - 1, 0) : a] in tuple("-./:+("),
        ],
        float,
    )


def _best(length: int, spans: list[tuple[int, int]], scores: np.ndarray) -> list[tuple[int, int]]:
    """The spans, by their place in the list and with their kinds, that have the highest sum without overlap. A token outside counts 0."""
    ending: dict[int, list[int]] = {}
    for i, (_, end) in enumerate(spans):
        ending.setdefault(end, []).append(i)
    kinds, most = scores.argmax(axis=1), scores.max(axis=1)
    best, back = [0.0] * (length + 1), [-1] * (length + 1)
    for end in range(1, length + 1):
        best[end] = best[end - 1]
        for i in ending.get(end, ()):
            if (score := best[spans[i][0]] + most[i]) > best[end]:
                best[end], back[end] = score, i
    chosen, at = [], length
    while at:
        i = back[at]
        chosen += [(i, int(kinds[i]))] if i >= 0 else []
        at = spans[i][0] if i >= 0 else at - 1
    return chosen[::-1]


@cache
def fitted_weights() -> np.ndarray:
    """A row for each of KINDS, fitted to made-up fields by the gradient of the likelihood of their true spans."""
    draw = random.Random(0)
    examples = []
    for _ in range(EXAMPLES):
        text, truth = made_up_field(draw)
        tokens = [m.span() for m in TOKEN.finditer(text)]
        candidates = _candidates(text, tokens)
        named = {(a, b): KINDS.index(kind) for a, b, kind in truth}
        true = [(i, named[span]) for i, (a, b, _) in enumerate(candidates) if (span := (tokens[a][0], tokens[b - 1][1])) in named]
        if candidates:
            examples.append((len(tokens), candidates, np.array([x for *_, x in candidates]), true))
    weights = np.zeros((len(KINDS), len(examples[0][2][0])))
    squares = np.full_like(weights, 1e-6)
    for _ in range(PASSES):
        for length, candidates, features, true in examples:
            change = -_chances(length, candidates, features @ weights.T)
            for i, kind in true:
                change[i, kind] += 1
            slope = change.T @ features - 1e-4 * weights
            squares += slope**2
            weights += STEP * slope / np.sqrt(squares)
    return weights


def _chances(length: int, candidates: list[tuple], scores: np.ndarray) -> np.ndarray:
    """How likely each candidate is a span of each kind, over all ways to choose spans (sums forward and backward)."""
    whole = np.logaddexp.reduce(scores, axis=1)
    before, after = np.full(length + 1, -np.inf), np.full(length + 1, -np.inf)
    before[0] = after[length] = 0
    order = sorted(range(len(candidates)), key=lambda i: candidates[i][1])
    k = 0
    for end in range(1, length + 1):
        before[end] = before[end - 1]
        while k < len(order) and candidates[order[k]][1] == end:
            before[end] = np.logaddexp(before[end], before[candidates[order[k]][0]] + whole[order[k]])
            k += 1
    k = len(candidates) - 1
    for start in range(length - 1, -1, -1):
        after[start] = after[start + 1]
        while k >= 0 and candidates[k][0] == start:
            after[start] = np.logaddexp(after[start], after[candidates[k][1]] + whole[k])
            k -= 1
    edges = np.array([before[a] + after[b] for a, b, _ in candidates])
    return np.exp(scores + (edges - before[length])[:, None])


def made_up_field(draw: random.Random) -> tuple[str, list[tuple[int, int, str]]]:
    """One to four invented numbers side by side, and the spans of those that are personal data."""
    text, truth = "", []
    for _ in range(draw.randint(1, 4)):
        kind = draw.choice(["ip", "card", "phone", "phone", *["other"] * 3])
        value = _made_up(kind, draw)
        text += draw.choice([" ", " ", ", ", "; ", " - "]) if text else ""
        if kind != "other":
            truth.append((len(text), len(text) + len(value), kind))
        text += value
    return text, truth


def _made_up(kind: str, draw: random.Random) -> str:
    def digits(form: str) -> str:
        return re.sub("#", lambda _: str(draw.randint(0, 9)), form)

    if kind == "ip":
        return ".".join(str(draw.randint(0, 255)) for _ in range(4))
    if kind == "card":
        value = digits(draw.choice(["#### #### #### ####", "####-####-####-####", "################", "#### ###### #####"]))
        return next(x for x in (f"{value[:-1]}{i}" for i in range(10)) if _luhn(re.sub("[^0-9]", "", x)))
    if kind == "phone":
        return digits(draw.choice(["+## ### ### ####", "+# ### ### ####", "(###) ###-####", "###-###-####", "### ### ####", "+###########"]))
    value = digits(draw.choice(["####", "##", "#", "20##-0#-1#", "1#/0#/20##", "1#:##:##", "#.##.#", "###,###", "#######", "##########", "################", "####.##"]))
    return value if not _luhn(re.sub("[^0-9]", "", value)) else value[:-1] + str((int(value[-1]) + 1) % 10)
