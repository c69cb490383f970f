"""Surrogates for personal data: keyed, type-consistent replacements.

Numbers, addresses and credentials are replaced by a keyed permutation within their own format, so different values
always get different surrogates and the same value the same one everywhere; phone and card numbers also when they are written with
other spaces and marks. Names after a title get an invented name of the
same script and gender, also where the document repeats them without the title. A surrogate that is itself found in the corpus, or that two names share, is drawn again
until none is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agriprice.llm.chunks import stored

# Titles by the gender they tell (n: none).
TITLES = {"n": ("Dr", "Prof", "Professor", "Доктор", "Профессор"),
          "f": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Mlle", "Madame", "Señora", "Sra", "Doña", "Госпожа", "Κυρία"),
          "m": ("Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "Don", "Господин", "Κύριος")}
_CAPITAL, _SMALL = "A-ZÀ-ÖØ-ÞА-ЯЁΑ-ΩΆ-Ώ", "a-zß-öø-ÿа-яёα-ωά-ώ"
# Small words inside family names.
PARTICLES = ("de", "da", "do", "dos", "di", "du", "del", "della", "la", "le", "van", "von", "der", "den", "ter", "zu", "al", "el", "bin")
_PART = f"(?:[{_CAPITAL}]['’])?[{_CAPITAL}][{_CAPITAL}{_SMALL}]+"
_NAME = f"(?:(?:{'|'.join(PARTICLES)}) ){{0,3}}{_PART}(?:-{_PART})?"
_TITLES = {t: g for g, titles in TITLES.items() for title in titles for t in (title, title.upper())}
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# What a value may not touch: scripts without spaces write their letters right beside it.
_ASCII = r"A-Za-z\d_"
PATTERN = re.compile("|".join((
    rf"(?P<email>(?<![{_ASCII}.+-])[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{{2,}})",
    rf"(?P<phone>(?<![{_ASCII}+])\+\d{{1,3}}[ .-]?(?:\(\d{{2,4}}\)|\d{{2,4}})(?:[ .-]?\d{{2,4}}){{2,4}}(?![{_ASCII}])"
    rf"|(?<![{_ASCII}])\(\d{{3}}\) ?\d{{3}}-\d{{4}}(?![{_ASCII}])|(?<![{_ASCII}.-])(?:1-)?\d{{3}}-\d{{3}}-\d{{4}}(?![{_ASCII}-]))",
    rf"(?P<ip>(?<![{_ASCII}.]){_OCTET}(?:\.{_OCTET}){{3}}(?![{_ASCII}]|\.\d))",
    rf"(?P<social>(?<![{_ASCII}-])\d{{3}}-\d{{2}}-\d{{4}}(?![{_ASCII}-]))",
    rf"(?P<card>(?<![{_ASCII}.-])\d(?:[ -]?\d){{12,18}}(?![{_ASCII}-]))",
    rf"(?P<key>(?<![{_ASCII}])(?:AKIA|ASIA)[A-Z0-9]{{16}}(?![{_ASCII}]))",
    r"(?i:(?:password|passwd|secret|token|api_?key)[\"']?[ \t]*[=:][ \t]*[\"']?)(?P<secret>(?=[+/_-]*[A-Za-z0-9])[A-Za-z0-9+/_-]{8,})",
    rf"(?<![{_CAPITAL}{_SMALL}\d_])(?:{'|'.join(_TITLES)})\.? (?P<name>{_NAME}(?: {_NAME})?)")))
_NAME_PART = re.compile(f"(?<![{_CAPITAL}{_SMALL}0-9_]){_PART}(?![{_CAPITAL}{_SMALL}0-9_])")
# A line without one of these holds no entity.
_TRIGGER = re.compile(r"[\d@=:]")
_OPENINGS = ("AKIA", "ASIA", *(f"{t}{end} " for t in _TITLES for end in ("", ".")))
# A format in which that many draws found no free surrogate gets a character more.
_DRAWS = 8
_SCRIPTS = {"latin": ("bdfgklmnprstv", "aeiou", "a", "n"), "cyrillic": ("бвгдзклмнрст", "аеиоу", "а", "н"),
            "greek": ("βγδκλμνπρστ", "αεηιο", "α", "ς")}


def _number(key: bytes, *parts: object) -> int:
    return int.from_bytes(blake2b("\x1f".join(map(str, parts)).encode(), key=key, digest_size=16).digest(), "big")


def _permute(x: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0 to ``size`` - 1 (rounds of additions between two halves)."""
    if size < 2:
        return x
    half = int(size**0.5) + 1
    while True:
        a, b = divmod(x, half)
        for r in range(6):
            if r % 2:
                b = (b + _number(key, tweak, r, a)) % half
            else:
                a = (a + _number(key, tweak, r, b)) % half
        x = a * half + b
        if x < size:
            return x


def _rewrite(text: str, key: bytes, tweak: str, fixed: int = 0, group_start: bool = False) -> str:
    """Permute all letters and digits of a text within their kinds; the first ``fixed`` characters and all marks stay."""
    letters = [c for c in text[fixed:] if c.isascii() and c.isalpha()]
    hexadecimal = bool(letters) and all(c in "abcdefABCDEF" for c in letters)
    kinds = []
    for i, c in enumerate(text):
        if i < fixed or not (c.isascii() and c.isalnum()):
            kinds.append(None)
        elif c.isdigit():
            lead = group_start and c >= "2" and not text[i - 1: i].isdigit()
            kinds.append("23456789" if lead else "01" if group_start and not text[i - 1: i].isdigit() else "0123456789")
        else:
            kinds.append(("abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz") if c.islower() else
                         "ABCDEF" if hexadecimal else "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    value, size = 0, 1
    for c, kind in zip(text, kinds, strict=True):
        if kind:
            value, size = value * len(kind) + kind.index(c), size * len(kind)
    value = _permute(value, size, key, tweak + "".join("." if k is None else k[0] for k in kinds) + text[:fixed])
    out = []
    for c, kind in zip(reversed(text), reversed(kinds), strict=True):
        if kind:
            value, i = divmod(value, len(kind))
            c = kind[i]
        out.append(c)
    return "".join(reversed(out))


def _check_digit(digits: str) -> int:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (2 - i % 2)
        total += n - 9 * (n > 9)
    return -total % 10


def _invented_name(word: str, gender: str, key: bytes, attempt: int) -> str:
    script = "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "greek" if "Ͱ" <= word[0] <= "Ͽ" else "latin"
    consonants, vowels, female, male = _SCRIPTS[script]
    n, out = _number(key, "name", gender, word.casefold(), attempt), ""
    for _ in range(3 + attempt // 4):
        n, c = divmod(n, len(consonants))
        n, v = divmod(n, len(vowels))
        out += consonants[c] + vowels[v]
    out = {"f": out[:-1] + female, "m": out + male}.get(gender, out)
    return out.upper() if word.isupper() else out.capitalize()


def _refilled(form: str, digits: str) -> str:
    """The text with its digits replaced, one by one."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in form)


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """Replacement of one value; ``attempt`` numbers further draws.

    Digits of other scripts are replaced like 0 to 9 and written in their script again.
    """
    zero = next((ord(c) - int(c) for c in value if c.isdecimal() and not c.isascii()), None)
    if zero is not None:
        plain = "".join(str(int(c)) if c.isdecimal() else c for c in value)
        return "".join(chr(zero + int(c)) if c.isdecimal() else c for c in surrogate(kind, plain, key, attempt))
    tweak = f"{kind}/{attempt}/"
    if kind.startswith("name"):
        return _invented_name(value, kind[-1], key, attempt)
    if kind == "card":
        digits = re.sub(r"\D", "", value)
        off = (int(digits[-1]) - _check_digit(digits[:-1])) % 10
        first = _rewrite(digits[:-1], key, tweak + str(off), fixed=1)
        return _refilled(value, first + str((_check_digit(first) + off) % 10))
    if kind == "ip":
        a, *rest = map(int, value.split("."))
        ok = 1 <= a <= 223
        n = ((a - 1) if ok else 0) << 24 | rest[0] << 16 | rest[1] << 8 | rest[2]
        n = _permute(n, 223 << 24 if ok else 1 << 24, key, tweak + ("" if ok else str(a)))
        return ".".join(map(str, ((n >> 24) + 1 if ok else a, n >> 16 & 255, n >> 8 & 255, n & 255)))
    if kind == "email":
        local, _, domain = value.partition("@")
        name, _, top = domain.rpartition(".")
        local += "a" * (attempt // _DRAWS)
        return f"{_rewrite(local, key, tweak + domain)}@{_rewrite(name, key, 'domain')}.{top}"
    if kind == "phone":
        digits = re.sub(r"\D", "", value)
        country = 1 if len(digits) == 11 and digits[0] == "1" else len(re.match(r"\+?(\d{1,3}|)", value)[1]) if value[0] == "+" else 0
        own = digits[country:]
        if len(own) == 10:  # area, exchange and line, however they are written
            own = re.sub(r"\D", "", _rewrite(f"{own[:3]}-{own[3:6]}-{own[6:]}", key, tweak, group_start=True))
        else:
            own = _rewrite(own, key, tweak)
        return _refilled(value, digits[:country] + own)
    if kind == "secret":
        value += "a" * (attempt // _DRAWS)
    return _rewrite(value, key, tweak, fixed=4 if kind == "key" else 0)


@lru_cache(maxsize=100_000)
def _cached(kind: str, value: str, key: bytes, attempt: int) -> str:
    return surrogate(kind, value, key, attempt)


def entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Start, end, kind and value of every entity of a text; each part of a name is one.

    A name that stands after a title somewhere is found everywhere in the text, with the gender of the last title before it
    (or of the first one after it).
    """
    found = list(_marked_entities(text))
    kinds = {value: kind for *_, kind, value in sorted(found, key=lambda e: (e[2] != "name_n", -e[0])) if kind.startswith("name")}
    if not kinds:
        yield from found
        return
    at = 0
    for start, end, kind, value in [*found, (len(text), len(text), "", "")]:
        for m in _NAME_PART.finditer(text, at, start):
            if m[0] in kinds:
                yield m.start(), m.end(), kinds[m[0]], m[0]
        if kind == "name_n":
            kind = kinds[value]  # a title that tells no gender does not make another person
        if kind:
            yield start, end, kind, value
        if kind.startswith("name"):
            kinds[value] = kind
        at = end


def _marked_entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Entities that their own line shows: by their format, or by a title or label before them."""
    at = 0
    for line in text.split("\n"):
        if _TRIGGER.search(line) or any(t in line for t in _OPENINGS):
            for start, end, kind, value in _line_entities(line):
                yield at + start, at + end, kind, value
        at += len(line) + 1


def _line_entities(line: str) -> Iterator[tuple[int, int, str, str]]:
    for m in PATTERN.finditer(line):
        kind, start = m.lastgroup, m.start(m.lastgroup)
        if kind != "name":
            yield start, m.end(kind), kind, m[kind]
            continue
        title = m[0][: start - m.start()].rstrip(". ")
        gender = _TITLES[title]
        for w in re.finditer(_PART, m["name"]):
            yield start + w.start(), start + w.end(), f"name_{gender}", w[0]


def replace(text: str | None, key: bytes, attempts: dict[tuple[str, str], int]) -> str | None:
    """The text with its entities replaced; everything else stays as it is."""
    if not text:
        return text
    out, at = [], 0
    for start, end, kind, value in entities(text):
        out += text[at:start], _cached(kind, value, key, attempts.get((kind, value), 0))
        at = end
    return "".join(out) + text[at:] if out else text


def _redrawn(docs: DataFrame, key: bytes, job: str) -> tuple[DataFrame, DataFrame]:
    """All entities by document, and those that need a later draw: ``kind, value, attempt``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(d, k, v) for d, t in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                    for k, v in {(k, v) for *_, k, v in entities(t or "")}]
            d, k, v = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.record_batch({"doc_id": pa.array(d, pa.int64()), "kind": pa.array(k, pa.string()), "value": pa.array(v, pa.string())})

    def drawn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind, value, attempt = (batch.column(c).to_pylist() for c in ("kind", "value", "attempt"))
            new = [surrogate(k, v, key, a) for k, v, a in zip(kind, value, attempt, strict=True)]
            yield pa.record_batch([*batch.columns, pa.array(new, pa.string())], names=["kind", "value", "attempt", "surrogate"])

    rows = stored(docs.select("doc_id", "text").mapInArrow(found, "doc_id long, kind string, value string"), job)
    real = stored(rows.select("kind", "value").distinct(), job)
    draws = stored(real.withColumn("attempt", F.lit(0)).mapInArrow(drawn, "kind string, value string, attempt int, surrogate string"), job)
    while True:
        rank = F.row_number().over(Window.partitionBy("kind", "surrogate").orderBy("attempt", "value"))
        taken = real.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("taken"))
        checked = stored(draws.withColumn("rank", rank).join(taken, ["kind", "surrogate"], "left")
                         .withColumn("again", (F.col("rank") > 1) | F.col("taken").isNotNull()), job)
        again = checked.where("again").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if again.isEmpty():
            return rows, checked.where("attempt > 0").select("kind", "value", "attempt")
        draws = stored(checked.where("not again").select(draws.columns).union(
            again.mapInArrow(drawn, "kind string, value string, attempt int, surrogate string")), job)


def anonymise(docs: DataFrame, key: str, job: str = "surrogates") -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced; all rows and columns stay.

    Detected are email and IP addresses, phone, card and social security numbers, access keys, passwords and other named
    secrets, and names after a title with their further mentions in the document. The same ``key`` gives the same surrogates in every run.
    Null and empty texts stay, repeated rows are replaced alike, and an empty table gives an empty one.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()
    rows, redrawn = _redrawn(docs, secret, job)
    columns, schema = docs.columns, docs.schema
    if redrawn.isEmpty():
        source = docs.withColumn("_redrawn", F.lit(None).cast("array<struct<kind:string,value:string,attempt:int>>"))
    else:
        own = rows.join(redrawn, ["kind", "value"]).groupBy(F.col("doc_id").alias("_id")).agg(
            F.collect_list(F.struct("kind", "value", "attempt")).alias("_redrawn"))
        source = docs.join(own, docs["doc_id"] == own["_id"], "left").drop("_id")
    at = columns.index("text")

    def replaced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            later = [{(r["kind"], r["value"]): r["attempt"] for r in rs or ()} for rs in batch.column(len(columns)).to_pylist()]
            texts = [replace(t, secret, a) for t, a in zip(batch.column(at).to_pylist(), later, strict=True)]
            parts = [pa.array(texts, pa.string()) if i == at else batch.column(i) for i in range(len(columns))]
            yield pa.record_batch(parts, names=columns)

    return source.mapInArrow(replaced, schema)


def anonymise_corpus(spark: SparkSession, tables_dir: str, key: str = "agriprice") -> DataFrame:
    """All documents with surrogates; set an own secret ``key`` where the mapping must stay private."""
    return anonymise(spark.read.parquet(f"{tables_dir}/documents.parquet"), key)
