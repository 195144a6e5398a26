"""Personal data in texts, replaced by invented data of the same kind and form.

A surrogate follows from a secret key and the entity alone, so the same person, card or address
gets the same one in every document. It keeps what matters for reading: letters stay letters of
their script and case, digits digits, separators stay, names keep their gender.

People are found by a title before their name. First name and surname have surrogates of their
own, so "Mrs Anna Miller", "Mrs Miller", "Anna Miller" and "Miller" stay one person, and the
mentions without a title are replaced wherever the text names that person with one.

Different entities could receive one surrogate by chance, or one that is itself somebody's
data. Such clashes are found over the whole corpus, and the entities concerned get another
surrogate; only these travel back to their documents.
"""

from __future__ import annotations

import hashlib
import hmac
import os
import re
import secrets
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast import workspace
from salescast.llm.names import free_prefix

MALE, FEMALE, EITHER = "male", "female", "either"
SURNAME = "surname"
TITLES = {
    "Mr": MALE, "Herr": MALE, "Monsieur": MALE, "Señor": MALE, "Sr": MALE, "господин": MALE,
    "Mrs": FEMALE, "Ms": FEMALE, "Miss": FEMALE, "Frau": FEMALE, "Madame": FEMALE, "Mme": FEMALE, "Señora": FEMALE, "Sra": FEMALE, "госпожа": FEMALE,
    "Dr": EITHER, "Prof": EITHER,
}
FIRST_NAMES = {
    ("latin", MALE): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Henry", "Jonas", "Lucas", "Martin", "Oscar", "Peter", "Simon", "Thomas", "Victor"],
    ("latin", FEMALE): ["Alice", "Bella", "Clara", "Diana", "Emma", "Flora", "Helen", "Julia", "Laura", "Maria", "Nina", "Olivia", "Paula", "Sarah", "Vera"],
    ("cyrillic", MALE): ["Антон", "Борис", "Виктор", "Глеб", "Иван", "Максим", "Павел", "Роман"],
    ("cyrillic", FEMALE): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
}
SYLLABLES = {
    "latin": ["bar", "ben", "cor", "dal", "den", "fel", "gar", "hol", "kel", "lan", "lin", "mar", "mer", "nor", "ol", "per", "ran", "sel", "ter", "wil"],
    "cyrillic": ["бар", "вел", "гор", "дан", "зар", "кор", "лит", "мар", "нев", "пол", "рос", "сел", "тар", "хол"],
}
_CAPITAL = f"[{''.join(c for c in map(chr, range(1 << 16)) if c.isupper())}]"
# Two letters at least: a single capital after a name is rather a word such as "I".
_NAME = rf"{_CAPITAL}(?:['’]{_CAPITAL})?[^\W\d_]+(?:['’]{_CAPITAL}[^\W\d_]+|-[^\W\d_]+)*"
_KEY_STARTS = ["AKIA", *(f"{name}{mark}" for name in ("sk", "pk", "ghp", "xoxa", "xoxb", "xoxp") for mark in "-_")]
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w+%-]+(?:\.[\w+%-]+)*@[\w-]+(?:\.[\w-]+)+",
    "secret": r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,}|AKIA[0-9A-Z]{16}|(?:sk|pk|ghp|xox[abp])[-_][0-9A-Za-z_-]{16,})(?![0-9A-Za-z])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?!\w)",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)",
    "phone": r"(?<![\w+])(?:\+\d[\d ().-]{6,17}\d|\(\d{2,5}\) ?\d{2,4}[ .-]?\d{3,5}|\d{3}[ .-]\d{3}[ .-]\d{4})(?!\d)",
    "card": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "name": rf"(?<!\w)(?P<title>{'|'.join(TITLES)})\.? (?:{_CAPITAL}\. ?)*(?P<first>{_NAME}|{_CAPITAL})(?: (?P<second>{_NAME}))?",
}
_ENTITY = re.compile("|".join(f"(?P<{kind}>{p})" for kind, p in PATTERNS.items()))
_DIGIT = re.compile(r"[\d@]")
_LONG_HEX = re.compile(r"[a-f]{32}|[A-F]{32}")
_TITLE = re.compile(rf"(?<!\w)(?:{'|'.join(TITLES)})\.? ")


def _may_hold_entities(text: str) -> bool:
    """A quick test that every text with a match of ``PATTERNS`` passes."""
    return bool(_DIGIT.search(text) or any(s in text for s in _KEY_STARTS) or any(t in text for t in TITLES) and _TITLE.search(text) or _LONG_HEX.search(text))


class Entity(NamedTuple):
    """Personal data at a place in a text.

    The kind of a first name is its gender, and its spelling has the surname behind it.
    """

    start: int
    end: int
    kind: str
    spelling: str
    continues: bool = False  # the surname of a mention that began with the first name


def find_entities(text: str) -> Iterator[Entity]:
    """Personal data in a text; names are one or two capitalised words after a title, and the
    same words elsewhere in the text. Initials stay.
    """
    if not _may_hold_entities(text):
        return
    matches = list(_ENTITY.finditer(text))
    named = [m for m in matches if m.lastgroup == "name"]
    people = _People(named) if named else None
    at = 0
    for m in matches:
        if people:
            yield from people.mentions(text, at, m.start())
        if m.lastgroup == "name":
            yield from people.parts(m, TITLES[m["title"]])
        else:
            yield Entity(m.start(), m.end(), m.lastgroup, m[0])
        at = m.end()
    if people:
        yield from people.mentions(text, at, len(text))


class _People:
    """The people that a text names with a title."""

    def __init__(self, named: list[re.Match]):
        self.first: dict[str, tuple[str, str]] = {}  # gender and surname by first name
        for m in named:
            name, gender = m["first"].lower(), TITLES[m["title"]]
            if m["second"] and (name not in self.first or self.first[name][0] == EITHER != gender):
                self.first[name] = gender, m["second"]
        self.surnames = {(m["second"] or m["first"]).lower() for m in named if m["second"] or m["first"].lower() not in self.first}
        # A single letter is no name without its title.
        names = sorted({n for m in named for n in m.group("first", "second") if n and len(n) > 1}, key=lambda n: (-len(n), n))
        name = rf"(?={_CAPITAL})(?i:{'|'.join(map(re.escape, names))})(?!\w)"
        self.known = re.compile(rf"(?<!\w)(?P<first>{name})(?: (?P<second>{name}))?") if names else None

    def mentions(self, text: str, start: int, end: int) -> Iterator[Entity]:
        """Mentions without a title between two places."""
        for m in self.known.finditer(text, start, end) if self.known else ():
            yield from self.parts(m, EITHER)

    def parts(self, m: re.Match, gender: str) -> Iterator[Entity]:
        """First name and surname of a mention, as far as it has them."""
        name = m["first"].lower()
        has_first = name in self.first and (m["second"] or name not in self.surnames)
        if has_first:
            known, surname = self.first[name]
            gender = next((g for g in (gender, known) if g != EITHER), None) or _usual_gender(name)
            yield Entity(*m.span("first"), gender, f"{m['first']} {m['second'] or surname}")
        else:
            yield Entity(*m.span("first"), SURNAME, m["first"])
        if m["second"]:
            yield Entity(*m.span("second"), SURNAME, m["second"], continues=True)


def _usual_gender(first_name: str) -> str:
    known = {n.lower(): g for (_, g), pool in FIRST_NAMES.items() for n in pool}
    return known.get(first_name) or (FEMALE if first_name[-1] in "aая" else MALE)


def canonical(kind: str, value: str) -> str:
    """The form that all spellings of an entity share."""
    if not value.isascii():
        value = re.sub(r"\d", lambda m: str(int(m[0])), value)
    if kind in ("card", "phone", "iban"):
        return re.sub(r"[^0-9A-Za-z+]", "", value)
    return value.lower()


class _Stream:
    """Reproducible choices from a key and a label."""

    def __init__(self, key: bytes, *label: object):
        self.state = int.from_bytes(b"".join(hmac.digest(key, repr((i, *label)).encode(), hashlib.sha256) for i in range(8)))

    def below(self, n: int) -> int:
        self.state, out = divmod(self.state, n)
        return out


def _digit(like: str, n: int) -> str:
    """The digit ``n`` in the script of another digit."""
    return chr(ord(like) - int(like) + n) if like.isdecimal() else str(n)


def _like(value: str, draw: _Stream, hexadecimal: bool = False) -> str:
    """Replace letters by letters and digits by digits; anything else stays."""
    out = []
    for c in value:
        if hexadecimal and c in "0123456789abcdefABCDEF":
            c = "0123456789abcdef"[draw.below(16)] if not value.isupper() else "0123456789ABCDEF"[draw.below(16)]
        elif c.isdigit():
            c = _digit(c, draw.below(10))
        elif c.isalpha():
            new = chr(ord("а") + draw.below(32)) if "Ѐ" <= c <= "ӿ" else chr(ord("a") + draw.below(26))
            c = new.upper() if c.isupper() else new
        out.append(c)
    return "".join(out)


def _passes_luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits_into(form: str, digits: str) -> str:
    rest = iter(digits)
    return re.sub(r"\d", lambda m: _digit(m[0], int(next(rest))), form)


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of an entity as it is spelt; ``attempt`` numbers its alternatives.

    A first name is followed by the surname it is spelt with, which stays. Later alternatives get longer, so there is a free one however many forms are taken. Only
    IP addresses cannot grow; they have four billion forms.
    """
    draw = _Stream(key, kind, canonical(kind, value), attempt)
    more = "0" * (attempt // 4)
    if kind == "email":
        local, domain = value.rsplit("@", 1)
        host, suffix = domain.rsplit(".", 1)
        # The domain follows from the domain alone: colleagues stay colleagues.
        return f"{_like(local + more, draw)}@{_like(host, _Stream(key, 'domain', host.lower()))}.{suffix}"
    if kind == "ip":
        return ".".join(str(1 + draw.below(254)) for _ in range(4))
    if kind in (MALE, FEMALE, SURNAME):
        return _name(kind, value, draw, attempt)
    value += more
    if kind in ("card", "phone", "identity"):
        old = re.sub(r"\D", "", value)
        fixed = 1 if value.startswith("+") else 0  # the first digit of a country code
        new = old[:fixed] + str(1 + draw.below(9)) + "".join(str(draw.below(10)) for _ in old[fixed + 1 :])
        if kind == "card" and _passes_luhn(old):
            new = next(new[:-1] + d for d in "0123456789" if _passes_luhn(new[:-1] + d))
        return _digits_into(value, new)
    if kind == "iban":
        return value[:2] + _like(value[2:], draw)
    prefix = re.match(r"AKIA|(?:sk|pk|ghp|xox[abp])[-_]|", value)[0]
    return prefix + _like(value[len(prefix) :], draw, hexadecimal=not prefix)


def _name(kind: str, value: str, draw: _Stream, attempt: int) -> str:
    old, *surname = value.split(" ")
    script = "cyrillic" if re.search("[Ѐ-ӿ]", old) else "latin"
    if kind != SURNAME and attempt < 4:
        pool = FIRST_NAMES[script, kind]
        new = pool[draw.below(len(pool))]
    else:
        syllables = SYLLABLES[script]
        new = "".join(syllables[draw.below(len(syllables))] for _ in range((4 if kind == SURNAME else 1) + attempt // 4)).capitalize()
        if kind == FEMALE:
            new += "a" if script == "latin" else "а"
    return " ".join([new.upper() if old.isupper() and len(old) > 1 else new, *surname])


def entities(docs: DataFrame) -> DataFrame:
    """Distinct personal data of all texts: ``kind``, ``value`` (canonical) and one ``spelling``."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(e.kind, canonical(e.kind, e.spelling)): e.spelling for t in batch.column("text") if t.is_valid for e in find_entities(t.as_py())}
            yield pa.record_batch({"kind": pa.array([k for k, _ in found], pa.string()), "value": pa.array([v for _, v in found], pa.string()), "spelling": pa.array(found.values(), pa.string())})

    found = docs.select("text").mapInArrow(find, "kind string, value string, spelling string")
    return found.groupBy("kind", "value").agg(F.min("spelling").alias("spelling"))


def later_attempts(found: DataFrame, key: bytes) -> DataFrame:
    """Entities whose first surrogate clashes: ``kind``, ``value`` and the ``attempt`` to use.

    A surrogate may neither equal an entity of the corpus nor the surrogate of another one. Of
    entities that share one the smallest keeps it.
    """

    def draw(kinds: pd.Series, spellings: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([canonical(k, surrogate(key, k, s, a)) for k, s, a in zip(kinds, spellings, attempts, strict=True)], dtype=object)

    new = F.pandas_udf(draw, "string")("kind", "spelling", "attempt")
    drawn = found.withColumn("attempt", F.lit(0)).withColumn("new", new).checkpoint()
    while True:
        # Later attempts give way to earlier ones, so settled surrogates never move.
        holders = drawn.groupBy("kind", "new").agg(F.min(F.struct("attempt", "value")).alias("first"), F.count("*").alias("n"))
        shared = drawn.join(holders.where("n > 1"), ["kind", "new"]).where(F.struct("attempt", "value") != F.col("first")).select("kind", "value")
        real = drawn.join(found.select("kind", F.col("value").alias("new")), ["kind", "new"], "left_semi").select("kind", "value")
        clashing = shared.union(real).distinct().withColumn("clash", F.lit(True)).checkpoint()
        if clashing.isEmpty():
            return drawn.where("attempt > 0").select("kind", "value", "attempt")
        moved = drawn.join(clashing, ["kind", "value"], "left").withColumn("attempt", F.col("attempt") + F.when(F.col("clash"), 1).otherwise(0))
        drawn = moved.select("kind", "value", "spelling", "attempt", F.when(F.col("clash"), new).otherwise(F.col("new")).alias("new")).checkpoint()


def with_surrogates(docs: DataFrame, key: bytes, count: str | None = None) -> DataFrame:
    """The documents with personal data in ``text`` replaced; ``count`` names an added column
    with the number of replacements. Missing texts stay missing, other columns as they are.
    """
    spark = docs.sparkSession
    workspace.ship_package(spark)
    workspace.ensure_checkpoint_dir(spark)
    others = later_attempts(entities(docs), key).checkpoint()
    columns, attempts, changes = docs.columns, F.lit(None).cast("map<string,int>"), free_prefix(docs) + "changes"
    if not others.isEmpty():
        docs, attempts = _with_attempts(docs, others)

    def replace(texts: pd.Series, attempts: pd.Series) -> pd.DataFrame:
        out, counts = [], []
        for text, other in zip(texts, attempts, strict=True):
            other, n = dict(other) if other is not None else {}, 0
            if text is not None:
                parts, at = [], 0
                for e in find_entities(text):
                    new = surrogate(key, e.kind, e.spelling, other.get(f"{e.kind} {canonical(e.kind, e.spelling)}", 0))
                    parts += [text[at : e.start], new.split(" ")[0] if e.kind in (MALE, FEMALE) else new]
                    at, n = e.end, n + (not e.continues)
                text = "".join(parts) + text[at:]
            out.append(text)
            counts.append(n)
        return pd.DataFrame({"text": pd.Series(out, dtype=object), "n": pd.Series(counts, dtype="int64")})

    changed = docs.withColumn(changes, F.pandas_udf(replace, "text string, n long")("text", attempts))
    kept = [F.col(changes)["text"].alias(c) if c == "text" else F.col(c) for c in columns if c != count]
    return changed.select(*kept, *([F.col(changes)["n"].alias(count)] if count else []))


def _with_attempts(docs: DataFrame, others: DataFrame) -> tuple[DataFrame, Column]:
    """Join to each text the attempts of those of its entities that have another surrogate."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(h, e.kind, canonical(e.kind, e.spelling)) for h, t in zip(batch.column("h").to_pylist(), batch.column("text"), strict=True) if t.is_valid for e in find_entities(t.as_py())]
            h, kind, value = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch({"h": pa.array(h, pa.string()), "kind": pa.array(kind, pa.string()), "value": pa.array(value, pa.string())})

    digest, own, attempts = F.sha2("text", 256), *(free_prefix(docs) + n for n in ("digest", "attempts"))
    held = docs.select(digest.alias("h"), "text").mapInArrow(find, "h string, kind string, value string").distinct()
    per_text = held.join(others, ["kind", "value"]).groupBy(F.col("h").alias(own)).agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(" ", "kind", "value"), "attempt"))).alias(attempts))
    return docs.withColumn(own, digest).join(per_text, own, "left"), F.col(attempts)


def surrogate_key(name: str = "SURROGATE_KEY") -> bytes:
    """The secret key from an environment variable, or a random one.

    With a random key surrogates agree within a run, but not with those of another run.
    """
    return os.environ[name].encode() if os.environ.get(name) else secrets.token_bytes(32)
