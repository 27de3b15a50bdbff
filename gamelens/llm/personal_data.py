"""Personal data and secrets in texts.

Patterns propose spans, check digits confirm them, and words nearby raise or lower
the score of what is left in doubt. Four kinds have plain rules and are always
reported. Further spans need a score of ``SURE``: numbers that the plain rules lose
because they run into a neighbouring number, account numbers, keys, and local phone
numbers where the text speaks of one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from gamelens.llm.buffers import add_columns

KINDS = ("email", "ip", "card", "phone", "iban", "secret")  # spans that start together come in this order
SURE = 0.5
NEAR = 40  # characters before a span in which words count

# The part of an address before the @ is found backwards from it, so that long runs of letters cost nothing.
_LOCAL = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)])) + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_NUMBERS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]+")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?i)(?:token|secret|passw(?:or)?d|api.?key|access.?key|private.?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
                     r"([A-Za-z0-9+/_=-]{16,}+)")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9.-]*[0-9])")
_WORD = re.compile(r"[^\W\d_]+")
# Digits in each part of a card number that is written in parts.
CARD_PARTS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4)}

SCORES = {"card": 0.6, "phone": 0.6, "iban": 0.7, "secret": 0.7, "local phone": 0.3, "email": 0.9, "ip": 0.6}
FOR = {
    "card": "card visa mastercard amex credit debit karte carte tarjeta cb",
    "phone": "phone tel telephone call mobile cell fax telefon rufnummer handy appelez portable teléfono móvil llame",
    "iban": "iban account bank konto compte cuenta",
    "secret": "token secret password key",
    "email": "email mail contact write kontakt correo courriel",
    "ip": "ip address host server adresse",
}
FOR = {kind: frozenset(words.split()) for kind, words in FOR.items()}
AGAINST = frozenset("isbn issn order invoice version serial sku article part bestellung rechnung commande pedido".split())


def luhn(digits: str) -> bool:
    """Whether the last digit fits the others, as in card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(account: str) -> bool:
    """Whether the check digits of an international account number fit it."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    free = 0  # where an address may start
    for match in _DOMAIN.finditer(text):
        at = match.start()
        free = max(free, text.rfind("@", free, at) + 1)
        start = free + len(text[free:at].rstrip(_LOCAL))
        if start < at:
            yield start, match.end()
            free = match.end()


def ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        parts = [p.lstrip("0") for p in match[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield match.span()


def _score(kind: str, text: str, start: int) -> float:
    words = set(_WORD.findall(text[max(0, start - NEAR):start].lower()))
    name = kind.removeprefix("local ")
    return round(SCORES[kind] + 0.3 * bool(words & FOR[name]) - 0.3 * bool(words & AGAINST), 1)


def _cards_inside(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Card numbers next to other numbers: one whole number, or parts of the usual sizes."""
    parts = [m.span() for m in _DIGITS.finditer(text, start, end)]
    at = 0
    while at < len(parts):
        for n in (1, 3, 4):
            sizes = tuple(b - a for a, b in parts[at:at + n])
            first, last = parts[at][0], parts[min(at + n, len(parts)) - 1][1]
            if (14 <= sizes[0] <= 19 if n == 1 else sizes in CARD_PARTS) and luhn(re.sub("[ -]", "", text[first:last])):
                yield first, last
                at += n
                break
        else:
            at += 1


def _account(match: re.Match) -> tuple[int, int] | None:
    """The account number in a match, which may run into the words after it."""
    number = match[0]
    while len(number) >= 15:
        if mod97(number.replace(" ", "")):
            return match.start(), match.start() + len(number)
        number = number.rpartition(" ")[0]
    return None


def _phone_inside(text: str, start: int, end: int, starts: list[int]) -> tuple[int, int] | None:
    """The phone number at the start of a run of numbers: up to the next other find, and at most 15 digits."""
    end = min(end, starts[bisect_right(starts, start)])
    digits, last = 0, start
    for match in _DIGITS.finditer(text, start, end):
        if digits + len(match[0]) > 15:
            break
        digits, last = digits + len(match[0]), match.end()
    return (start, last) if digits >= 10 else None


def find_spans(text: str) -> list[tuple[str, int, int, float, bool]]:
    """kind, start, end, score, and whether a plain rule found it, in the order of start and kind."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    doubtful: list[tuple[str, int, int]] = []
    runs: list[tuple[int, int]] = []
    lost: list[tuple[int, int]] = []
    if _DIGITS.search(text):
        found += [("ip", *span) for span in ips(text)]
        for match in _NUMBERS.finditer(text):
            if match.end() - match.start() >= 14:
                digits = match[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", *match.span()))
                elif len(digits) >= 14:
                    runs.append(match.span())
        for match in _PHONE.finditer(text):
            if 10 <= sum(map(len, _DIGITS.findall(match[0]))) <= 15:
                found.append(("phone", *match.span()))
            else:
                lost.append(match.span())
        doubtful += [("card", *span) for run in runs for span in _cards_inside(text, *run)]
        doubtful += [("iban", *span) for m in _IBAN.finditer(text) if (span := _account(m))]
        doubtful += [("secret", *m.span(1)) for m in _SECRET.finditer(text) if _DIGITS.search(m[1])]
        if lost:
            starts = sorted(a for _, a, _ in found + doubtful) + [len(text)]
            doubtful += [("phone", *span) for run in lost if (span := _phone_inside(text, *run, starts))]
        doubtful += [("local phone", *m.span()) for m in _LOCAL_PHONE.finditer(text)]
    spans = [(kind, a, b, _score(kind, text, a), True) for kind, a, b in found]
    if doubtful:
        taken = bytearray(len(text))
        for _, a, b in found:
            taken[a:b] = b"x" * (b - a)
        doubtful = [(*x, score) for x in doubtful if (score := _score(x[0], text, x[1])) >= SURE]
        # A doubtful span gives way to a plain one, and to one of a higher score.
        for kind, a, b, score in sorted(doubtful, key=lambda x: (-x[3], x[1])):
            if not any(taken[a:b]):
                taken[a:b] = b"x" * (b - a)
                spans.append((kind.removeprefix("local "), a, b, score, False))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``found`` to every row: the spans of personal data in the whole ``text``.

    Each has kind, start and end (characters, the end excluded), score (0 to 1) and
    plain, true for what the plain rules report:

    * email, name@host.domain; ip, four numbers up to 255; card, 14 to 19 digits
      whose check digit fits; phone, + and 10 to 15 digits. A match that fails its
      check is not tried again in another form by these rules;
    * the others, plain = false, never overlap another span.

    A null or empty text has none. Repeated rows are each searched.
    """
    struct = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                        ("score", pa.float64()), ("plain", pa.bool_())])

    def work(batch):
        rows = [[dict(zip(struct.names, s)) for s in find_spans(text)] if text else []
                for text in batch["text"].to_pylist()]
        return [pa.array(rows, pa.list_(struct))]
    return add_columns(docs, "found array<struct<kind: string, start: long, end: long, score: double, plain: boolean>>",
                       lambda: work)
