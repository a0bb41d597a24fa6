"""Personal data in texts, found at anchors and bounded by local parsers.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs before a
digit, digits, URL schemes, and cue words for accounts and addresses.  A small
deterministic parser then reads outwards from each anchor and checks what it
finds, so the rest of the text is never parsed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from aircast.llm.corpus import documents, put_back, set_aside, text_slices
from aircast.session import ensure_package_on_executors

# Order in which kinds of spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "account", "address", "login")

# Words before the number of an account or identity document.
ACCOUNT_CUES = ("account no", "account number", "acct", "kontonummer", "passport", "social security", "ssn",
                "numéro de compte", "número de cuenta")

# Street words: before the name in French and Spanish, after it in English and German.
STREETS_BEFORE = ("rue ", "avenue ", "boulevard ", "calle ", "avenida ", "plaza ")
STREETS_AFTER = (" street", " road", " avenue", " lane", " boulevard", "straße", "strasse", " platz")

# Characters of an IBAN by country code.
IBAN_LENGTHS = {code[:2]: int(code[2:]) for code in """AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18
DO28 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20
LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24
SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30""".split()}

_LOCAL_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_ACCOUNT = re.compile(r"(?:\.|:|#|=| is| n[or°º]\.?| number)*\s{0,2}([A-Z]{0,2}[0-9][0-9\- ]{4,22}[0-9])(?![0-9])")
_HOUSE_BEFORE = re.compile(r"(?<![\w.,])[0-9]{1,5}[a-zA-Z]?,? (?:[A-ZÀ-Þ][\w'’-]* ?){0,3}\Z")
_NAME_AFTER = re.compile(r"(?:(?:de|du|des|la|le|del|los|las|l')\s?)*[A-ZÀ-Þ][\w'’-]*(?: [A-ZÀ-Þ][\w'’-]*){0,3}(?:,? [0-9]{1,5}(?![0-9]))?")
_NAME_BEFORE = re.compile(r"[A-ZÀ-Þ][\w'’-]*\Z")
_HOUSE_AFTER = re.compile(r" [0-9]{1,4}[a-z]?(?![\w.])")
_LOGIN = re.compile(r"[^\s/?#@:]+(?::[^\s/?#@]*)?@(?=[A-Za-z0-9])")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _valid_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _iban_end(text: str, start: int) -> int | None:
    """Where the valid IBAN at ``start`` ends, if there is one.

    Words and numbers after it can look like more of it, so the length that its
    country prescribes decides; with an unknown country, the check digits do.
    """
    found = _IBAN.match(text, start)
    if not found:
        return None
    ends = [i + 1 for i in range(start, found.end()) if text[i] != " "]
    length = IBAN_LENGTHS.get(text[start:start + 2])
    for end in ends[length - 1:length] if length else ends[:13:-1]:
        after = text[end:end + 1]
        if not (after.isascii() and after.isalnum()) and _valid_iban(text[start:end]):
            return end
    return None


def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, ("digit", 1))
        automaton.add_word("+" + digit, ("phone", 2))
    for anchor, kind in (("@", "email"), ("://", "login"), *((c, "account") for c in ACCOUNT_CUES),
                         *((c, "street_before") for c in STREETS_BEFORE), *((c, "street_after") for c in STREETS_AFTER)):
        automaton.add_word(anchor, (kind, len(anchor)))
    automaton.make_automaton()
    return automaton


_ANCHORS = _anchors()


def _email(text: str, at: int, free: int) -> Span | None:
    """The address around an at-sign, its name part not before ``free``."""
    start = at
    while start > free and text[start - 1] in _LOCAL_CHARACTERS:
        start -= 1
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return ("email", start, domain.end()) if domain else None


def _ip(text: str, at: int, free: int) -> Span | None:
    found = _IP.match(text, at)
    return ("ip", at, found.end()) if found else None


def _card(text: str, at: int, free: int) -> Span | None:
    found = _CARD.match(text, at)
    return ("card", at, found.end()) if found else None


def _phone(text: str, at: int, free: int) -> Span | None:
    found = _PHONE.match(text, at)
    return ("phone", at, found.end()) if found else None


def _digits(text: str) -> str:
    return "".join(filter("0123456789".__contains__, text))


# Whether what a parser read is one of its kind.
_VALID: dict[str, Callable[[str], bool]] = {
    "email": lambda found: True,
    "ip": lambda found: all(int(part.lstrip("0")[:4] or 0) <= 255 for part in found.split(".")),
    "card": lambda found: 16 <= len(d := _digits(found)) <= 19 and passes_luhn(d),
    "phone": lambda found: 8 <= len(_digits(found)) <= 15,
}


def _cued(text: str, lowered: str, kind: str, start: int, end: int) -> Span | None:
    """What the cue at ``start`` to ``end`` announces: an account number, a street address or a login in a URL."""
    if kind == "login":
        found = _LOGIN.match(text, end)
        return ("login", end, found.end() - 1) if found else None
    if start and lowered[start].isalpha() and lowered[start - 1].isalpha() and lowered[start:end] not in ("straße", "strasse"):
        return None
    if kind == "account":
        found = _ACCOUNT.match(text, end)
        return ("account", found.start(1), found.end(1)) if found else None
    if kind == "street_before":
        house = _HOUSE_BEFORE.search(text, max(0, start - 60), start)
        name = _NAME_AFTER.match(text, end)
        return ("address", house.start() if house else start, name.end()) if name and (house or name[0][-1].isdigit()) else None
    if end < len(text) and text[end].isalnum():
        return None
    house = _HOUSE_BEFORE.search(text, max(0, start - 60), start)
    if house and house[0][-1].isalpha():
        return "address", house.start(), end
    name, number = _NAME_BEFORE.search(text, max(0, start - 40), start), _HOUSE_AFTER.match(text, end)
    return ("address", name.start(), number.end()) if name and number else None


def find_personal_data(text: str) -> list[Span]:
    """All spans of one text as (kind, start, end) in code points, by kind and start.

    Emails, IP addresses, payment cards and phone numbers are the leftmost
    non-overlapping ones of their kind.  A stretch that looks like one but fails
    its check is skipped as a whole.  IBANs, account numbers after a cue word,
    street addresses with a house number, and logins inside URLs are added.
    """
    spans: list[Span] = []
    free = dict.fromkeys(KINDS, 0)
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters change length; keep positions
        lowered = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    last_digit = -2

    def read(parser: Callable[[str, int, int], Span | None], kind: str, at: int) -> None:
        if at >= free[kind] and (span := parser(text, at, free[kind])):
            free[kind] = span[2]
            if _VALID[kind](text[span[1]:span[2]]):
                spans.append(span)

    for last, (kind, length) in _ANCHORS.iter(lowered):
        start = last + 1 - length
        if kind == "digit":
            # A parser starts at the first digit of a run, or where its last find cut the run.
            fresh, last_digit = last != last_digit + 1, last
            if fresh or last == free["ip"]:
                read(_ip, "ip", last)
            if fresh or last == free["card"]:
                read(_card, "card", last)
            if fresh and last > 1 and last >= free["iban"] and text[last - 2:last].isupper() and (end := _iban_end(text, last - 2)):
                spans.append(("iban", last - 2, end))
                free["iban"] = end
        elif kind == "email":
            read(_email, "email", last)
        elif kind == "phone":
            read(_phone, "phone", start)
        elif (span := _cued(text, lowered, kind, start, last + 1)) and span[1] >= free[span[0]]:
            spans.append(span)
            free[span[0]] = span[2]
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(parts) + text[at:]


SPANS = StructField("spans", ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer")))


def with_personal_data(docs: DataFrame, redacted: bool = False) -> DataFrame:
    """``spans`` of each row of ``docs`` (see ``find_personal_data``) beside its other columns.

    With ``redacted`` the text is kept with its spans replaced, otherwise it is
    dropped.  A null text has no spans and stays null.
    """
    ensure_package_on_executors(docs.sparkSession)
    kept = [f for f in docs.schema.fields if f.name != "spans" and (redacted or f.name != "text")]
    schema = StructType([*kept, SPANS])
    own = docs.withColumn("_missing", F.col("text").isNull()) if redacted else docs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            found = [find_personal_data(t) for t in texts]
            columns = {f.name: batch.column(f.name) for f in kept}
            if redacted:
                columns["text"] = pa.array([None if gone else redact(t, s) if s else t for t, s, gone in
                                            zip(texts, found, batch.column("_missing").to_pylist())], pa.string())
            columns["spans"] = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in found], kind_type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return own.mapInArrow(run, schema)


def _listing(spans) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, positions and a checksum of the personal data in every document."""
    found = with_personal_data(documents(spark, data_dir, "doc_id", "text"))
    base = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:4]))
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(_listing(base), 256).alias("base_sha256"), _listing(F.col("spans")).alias("spans"))


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data replaced in ``text``, and ``n_chars`` counted anew if there is one.

    All other columns stay as they are, whatever their names.
    """
    cleaned = put_back(with_personal_data(set_aside(docs, "text"), redacted=True), docs.columns)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned
