"""Personal data replaced by surrogates of the same kind.

Every distinct entity of the corpus gets one surrogate, derived from a secret
key: letters stay letters of their script and case, digits stay digits, and a
person keeps the gender that a title gives. Persons are found after titles,
salutations and closing words, and then wherever the same document names them. The same entity reads
the same in every document. Assigned surrogates are checked against each other and
against all real entities, and drawn anew until no two coincide.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feederflow.llm.hashing import small_batches
from feederflow.llm.storage import joinable, stored

TITLES = {
    "Mr": "m", "Herr": "m", "Señor": "m", "Monsieur": "m", "Κύριος": "m", "κύριος": "m", "господин": "m", "Господин": "m", "г-н": "m",
    "Mrs": "f", "Ms": "f", "Miss": "f", "Frau": "f", "Señora": "f", "Madame": "f", "Κυρία": "f", "κυρία": "f", "госпожа": "f", "Госпожа": "f", "г-жа": "f",
    "Dr": "n", "Prof": "n",
}

# What stands before a full name without a title, and words that follow it
# without being names.
LEADS = ["Dear", "Hello", "my name is", "My name is", "egards,", "incerely,", "ours truly,"]
ROLES = ["All", "Sir", "Madam", "Customer", "Customers", "Client", "Team", "Hiring", "Human", "Manager", "Editor", "Editors", "Reader", "Readers", "Friend", "Friends", "Colleague", "Colleagues", "Valued", "World", "The", "Your"]

# Alphabets by script: syllable onsets, vowels, and name endings by gender.
SCRIPTS = {
    "latin": ("b d f g k l m n p r s t v".split(), "a e i o u".split(), {"m": "n", "f": "na", "n": "l"}),
    "greek": ("β δ γ κ λ μ ν π ρ σ τ φ".split(), "α ε ι ο υ".split(), {"m": "ς", "f": "να", "n": "λ"}),
    "cyrillic": ("б в г д к л м н п р с т".split(), "а е и о у".split(), {"m": "н", "f": "на", "n": "л"}),
}

# A capital or a letter without case, then letters; parts may be joined as in O'Neill or Smith-Jones.
_NAME = r"[^\W\d_a-zß-öø-ÿά-ώа-џ](?:[^\W\d_]+|(?=['’][^\W\d_]{2}))(?:[-'’][^\W\d_]{2,})*"

ENTITIES = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?P<phone>\+\d{1,3}[ -]?\(?\d{2,4}\)?(?:[ -]?\d{2,4}){2,3}(?!\d)"
    r"|(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[-. ])\d{3}[-. ]\d{4}(?![\w-]*\d))"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]*\d))"
    r"|(?P<card>(?<![\w-])\d{4}(?:[ -]?\d{4}){3}(?![\w-]*\d))"
    r"|(?P<secret>(?<![0-9A-Za-z])(?=[a-fA-F]*\d)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z]))"
    rf"|(?<!\w)(?P<title>{'|'.join(TITLES)})\.?[ ](?P<person>{_NAME}(?:[ ]{_NAME})?)"
    rf"|(?:{'|'.join(LEADS)})\s+(?!(?:{'|'.join([*ROLES, *TITLES])})\b)(?P<named>{_NAME}[ ](?!(?:{'|'.join(ROLES)})\b){_NAME})"
)
_ACCOUNT = re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)")

# A text without these holds no entity.
_SIGN = re.compile(r"[@\d]")
_NAME_SIGNS = [*(t + end for t in TITLES for end in (" ", ". ")), *LEADS]


def _account_rest(number: str) -> int:
    """An international account number modulo 97, which is 1 if it is valid."""
    plain = number.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97


def _accounts(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Valid account numbers; a word in capitals behind one is no part of it."""
    for m in _ACCOUNT.finditer(text):
        number = m[0]
        while _account_rest(number) != 1 and " " in number:
            number = number.rpartition(" ")[0]
        if len(number) > 14 and _account_rest(number) == 1:
            yield m.start(), m.start() + len(number), "account", number


def _apart(spans: list[tuple[int, int, str, str]], others: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """The ``others`` that overlap none of ``spans``."""
    spans = sorted(spans)
    starts = [x[0] for x in spans]

    def free(start: int, end: int) -> bool:
        at = bisect_left(starts, end)
        return not at or spans[at - 1][1] <= start

    return [x for x in others if free(x[0], x[1])]


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of each entity in text order; a full name
    gives two, since its parts also occur alone. Kinds of given names tell
    gender: ``given-f``, or ``given-n`` if no title in the text does. A name in
    capitals has the value of the same name in ordinary case, if there is one."""
    if not _SIGN.search(text) and not any(x in text for x in _NAME_SIGNS):
        return []
    found, persons = [], []
    for m in ENTITIES.finditer(text):
        kind = m.lastgroup
        start, end = m.span(kind)
        if kind in ("person", "named"):
            given, _, family = m[kind].rpartition(" ")
            persons.append((start, given, family, TITLES.get(m["title"], "n")))
        else:
            found.append((start, end, kind, m[kind]))
    accounts = list(_accounts(text))
    if accounts:
        found = accounts + _apart(accounts, found)
    if not persons:
        return sorted(found)

    genders: dict[str, str] = {}  # of full names and of given names
    for _, given, family, gender in sorted(persons, key=lambda p: p[3] == "n"):
        if given:
            genders.setdefault(f"{given} {family}", gender)
            genders.setdefault(given, gender)
    for full in [x for x in genders if " " in x and genders[x] == "n"]:
        genders[full] = genders[full.partition(" ")[0]]
    families = {family for _, _, family, _ in persons}
    spelled = {x.upper(): x for x in sorted(families | {x for x in genders if " " not in x})}

    def parts(start: int, name: str, gender: str) -> list[tuple[int, int, str, str]]:
        """A full name's two entities, or the one of a family name."""
        given, _, family = name.rpartition(" ")
        end = start + len(name)
        first = [(start, start + len(given), f"given-{gender}", spelled[given.upper()])] if given else []
        return [*first, (end - len(family), end, "family", spelled[family.upper()])]

    titled = [x for start, given, family, _ in persons for x in parts(start, f"{given} {family}".strip(), genders.get(f"{given} {family}", "n"))]
    found += _apart(found, titled)
    # All mentions in one search. Full names come first: they tell whether a
    # word is a given or a family name.
    known = {form: name for name in [*genders, *families] for form in (name.upper(), name)}
    either = "|".join(re.escape(x) for x in sorted(known, key=lambda x: (" " not in x, -len(x), x)))
    mentions = []
    for m in re.finditer(rf"(?<![^\W_])(?:{either})(?![^\W_])", text):
        name = known[m[0]]
        if " " in name or name in families:
            mentions += parts(m.start(), m[0], genders.get(name, "n"))
        else:
            mentions.append((*m.span(), f"given-{genders[name]}", spelled[name.upper()]))
    return sorted(found + _apart(found, mentions))


class _Draws:
    """Endless keyed numbers for one entity."""

    def __init__(self, key: bytes, *parts: object):
        self.seed, self.n = hashlib.blake2b("\0".join(map(str, parts)).encode(), key=key[:64]).digest(), 0

    def __call__(self, below: int) -> int:
        self.n += 1
        return int.from_bytes(hashlib.blake2b(self.seed + self.n.to_bytes(4, "big"), digest_size=8).digest(), "big") % below


def _same_format(text: str, draw: Callable[[int], int], letters: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    out = []
    for c in text:
        if c.isdigit():
            out.append(str(draw(10)))
        elif c.isalpha():
            new = letters[draw(len(letters))]
            out.append(new.upper() if c.isupper() else new)
        else:
            out.append(c)
    return "".join(out)


def _luhn_sum(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement of an entity; ``attempt`` counts draws that collided.

    Every few attempts the range to draw from grows, so that a free surrogate
    is found however many entities there are.
    """
    draw, wider = _Draws(key, kind, value, attempt), attempt // 4
    if kind == "email":  # reserved domains reach nobody
        return f"{_same_format(value.split('@')[0], draw)}@{_same_format('aaaa0' + 'a' * wider, draw)}.example.com"
    if kind == "ip":  # the private range, then the reserved one, then any address
        first = (10, 240 + draw(16), draw(256))[min(wider, 2)]
        return f"{first}.{draw(256)}.{draw(256)}.{draw(256)}"
    if kind == "phone":
        country, rest = re.match(r"(\+\d{1,3}(?=[ (-]|\d)|)(.*)", value, re.S).groups()
        return country + _same_format(rest + "0" * wider, draw)
    if kind == "ssn":
        return _same_format(value + "0" * wider, draw)
    if kind == "secret":
        return _same_format(value, draw, "abcdef")
    if kind == "account":  # the country stays, and the check digits fit
        new = value[:2] + "00" + _same_format(value[4:], draw)
        return f"{new[:2]}{98 - _account_rest(new):02d}{new[4:]}"
    if kind == "card":
        new = _same_format(value + "0" * wider, draw)
        if _luhn_sum(re.sub(r"\D", "", value)) == 0:
            new = next(x for x in (new[:-1] + str(d) for d in range(10)) if _luhn_sum(re.sub(r"\D", "", x)) == 0)
        return new
    first = value[0].lower()
    script = "greek" if "α" <= first <= "ω" else "cyrillic" if "а" <= first <= "я" else "latin"
    onsets, vowels, endings = SCRIPTS[script]
    name = "".join(onsets[draw(len(onsets))] + vowels[draw(len(vowels))] for _ in range(3 + attempt // 4)) + endings[kind.rpartition("-")[2] if "-" in kind else "n"]
    return name.upper() if value.isupper() else name.capitalize()


def assign_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """``kind``, ``value`` and ``surrogate`` for the distinct entities of ``found``.

    No surrogate equals another one, of whatever kind, or a real entity. Of two
    that collide, the one with fewer attempts, then the smaller kind and value,
    stays.
    """

    @F.pandas_udf("string")
    def draw(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(key, *x) for x in zip(kind, value, attempt, strict=True)], dtype=object)

    table = stored(found.select("kind", "value").distinct().withColumn("attempt", F.lit(0)).withColumn("surrogate", draw("kind", "value", "attempt")), "surrogates")
    while True:
        owner = table.groupBy("surrogate").agg(F.count("*").alias("n"), F.min(F.struct("attempt", "kind", "value")).alias("owner")).where("n > 1")
        real = table.select(F.col("value").alias("real")).distinct()
        marked = table.join(owner, "surrogate", "left").join(real, F.col("surrogate") == F.col("real"), "left")
        clash = F.col("real").isNotNull() | (F.col("owner").isNotNull() & (F.struct("attempt", "kind", "value") != F.col("owner")))
        marked = stored(marked.select("kind", "value", "surrogate", (F.col("attempt") + F.coalesce(clash, F.lit(False)).cast("int")).alias("attempt"), F.coalesce(clash, F.lit(False)).alias("clash")), "surrogate-check")
        if not marked.where("clash").limit(1).count():
            return marked.select("kind", "value", "surrogate")
        table = stored(marked.select("kind", "value", "attempt", F.when(F.col("clash"), draw("kind", "value", "attempt")).otherwise(F.col("surrogate")).alias("surrogate")), "surrogates")


def pseudonymised(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts with every entity replaced.

    Returns per row: the id, ``text`` and ``n_replaced``. Texts without
    entities are unchanged and null stays null. Ids play no part, so rows with
    null or repeated ids are treated like others.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            rows = [(at, kind, value) for at, text in zip(batch.column("at").to_pylist(), batch.column("text").to_pylist(), strict=True) if text
                    for kind, value in {(k, v) for _, _, k, v in entities(text)}]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), *(pa.array([r[i] for r in rows], pa.string()) for i in (1, 2))], ["at", "kind", "value"])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            texts, counts = [], []
            for text, known in zip(batch.column("text").to_pylist(), batch.column("known").to_pylist(), strict=True):
                parts, end, n = [], 0, 0
                if known:
                    new = {(x["kind"], x["value"]): x["surrogate"] for x in known}
                    for start, stop, kind, value in entities(text):
                        name = new[kind, value]
                        shouted = value != text[start:stop] and text[start:stop].isupper()
                        parts += [text[end:start], name.upper() if shouted else name]
                        end, n = stop, n + 1
                texts.append("".join([*parts, text[end:]]) if n else text)
                counts.append(n)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], [id_col, "text", "n_replaced"])

    # Equal texts share their entities, so a hash of the text serves as the key.
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"), F.xxhash64(F.col(text_col).cast("string")).alias("at"))
    found = stored(rows.select("at", "text").mapInArrow(find, "at bigint, kind string, value string").distinct(), "entities")
    # A given name without gender takes the one that all other documents agree on.
    gendered = found.where(F.col("kind").isin("given-m", "given-f")).groupBy("value").agg(F.min("kind").alias("gendered"), F.max("kind").alias("other")).where("gendered = other")
    neutral = found.where("kind = 'given-n'").select("value").distinct().join(gendered, "value").select(F.lit("given-n").alias("kind"), "value", "gendered")
    found = stored(found.join(neutral, ["kind", "value"], "left").select("at", "value", F.col("kind").alias("said"), F.coalesce("gendered", "kind").alias("kind")), "gendered-entities")
    names = assign_surrogates(found, key)
    known = found.join(names, ["kind", "value"]).groupBy("at").agg(F.collect_list(F.struct(F.col("said").alias("kind"), "value", "surrogate")).alias("known"))
    size = found.agg(F.sum(80 + 2 * F.octet_length("value"))).first()[0] or 0
    return rows.join(joinable(known, size), "at", "left").select("id", "text", "known").mapInArrow(replace, f"`{id_col}` bigint, text string, n_replaced bigint")
