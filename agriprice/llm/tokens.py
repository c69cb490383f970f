"""BPE encoding and decoding with a minimal acyclic transducer as lexicon.

The corpus's frequent words are compiled with their token ids into an automaton whose words share prefixes
and suffixes; the sum of the outputs along a word's path is its number in a table of id runs. Executors
memory-map the automaton. Words outside it are merged exactly, by rank, many words at a time.

The vocabulary file describes a word-level BPE: NFC, lower case, white space dropped, words split by the
file's pattern, bytes as printable characters, and a mark on each word's last symbol.
"""

from __future__ import annotations

import hashlib
import json
import os
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEXICON_WORDS = 50_000
LEAST_COUNT = 8
CACHED_WORDS = 400_000
_TEXTS_AT_ONCE = 4 << 20

# Letters and digits (hexadecimal code points) that came after Unicode 16, by which the vocabulary's words are split.
LATER_CHARACTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6
187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Capital letters since Unicode 16 and their small letters, which Python's tables lack.
RECENT_LOWER_CASE = {
    0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB, 0xA7DC: 0x19B,
    **{c: c + 32 for c in range(0x10D50, 0x10D66)}, **{c: c + 27 for c in range(0x16EA0, 0x16EB9)}}


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


@lru_cache(maxsize=1)
def _recent_characters() -> frozenset[str]:
    """Characters that Python's or the pattern's tables treat unlike the vocabulary's."""
    return frozenset(map(chr, chain(RECENT_LOWER_CASE, *(range(first, last + 1) for first, last in _later_runs()))))


def _later_runs() -> list[tuple[int, int]]:
    return [(int(run.split("-")[0], 16), int(run.split("-")[-1], 16)) for run in LATER_CHARACTERS.split()]


@lru_cache(maxsize=1)
def _without_later(pattern: str) -> regex.Pattern:
    """The pattern with later characters taken out of its classes of letters and digits."""
    later = "".join(f"{chr(first)}-{chr(last)}" for first, last in _later_runs())
    return regex.compile(regex.sub(r"\\p\{[LN]\}", lambda kind: f"[{kind[0]}--[{later}]]", pattern), regex.V1)


class Vocabulary:
    """Tokens, merges and special tokens of a vocabulary file."""

    def __init__(self, described: str):
        spec = json.loads(described)
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in chain(ids.items(), self.special.items()):
            self.tokens[i] = token
        self.inner = np.array([ids[c] for c in _byte_symbols()], np.int64)
        self.last = np.array([ids[c + end] for c in _byte_symbols()], np.int64)
        pairs = np.array([(ids[a] << 32 | ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])], np.int64)
        self.pairs, self.ranks, self.joined = pairs[np.argsort(pairs[:, 0])].T.copy()
        split = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(split)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def split(self, text: str) -> list[str]:
        """Words and special tokens of a text."""
        if self.specials is None or "<|" not in text and not self.specials.search(text):
            return self._words(text)
        return list(chain.from_iterable(
            [part] if part in self.special else self._words(part) for part in self.specials.split(text)))

    def _words(self, text: str) -> list[str]:
        if text.isascii() or _recent_characters().isdisjoint(text):
            return self.words.findall(_normal(text))
        return _without_later(self.words.pattern).findall(_normal(text).translate(RECENT_LOWER_CASE))

    def merge(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word, by repeatedly joining the pair of lowest rank in every word at once."""
        data = np.frombuffer("".join(words).encode(), np.uint8)
        sizes = np.array([len(w.encode()) for w in words], np.int64)
        owner = np.repeat(np.arange(len(words)), sizes)
        symbol = self.inner[data]
        symbol[np.cumsum(sizes) - 1] = self.last[data[np.cumsum(sizes) - 1]]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            pair = symbol[:-1] << 32 | symbol[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
            none = len(self.ranks)
            rank = np.append(np.where((self.pairs[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], none), none)
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(symbol))))
            open_ = best < none
            done.append((owner[~open_], symbol[~open_]))
            hit = np.flatnonzero((rank == best) & open_)
            run = np.cumsum(np.concatenate(([True], np.diff(hit) > 1))) if len(hit) else hit
            start = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1]))) if len(hit) else hit
            hit = hit[(np.arange(len(hit)) - np.repeat(start, np.diff(np.append(start, len(hit))))) % 2 == 0] if len(hit) else hit
            symbol[hit] = self.joined[at[hit]]
            open_[hit + 1] = False
            symbol, owner = symbol[open_], owner[open_]
        owner, symbol = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return np.split(symbol[order].astype("<u4"), np.cumsum(np.bincount(owner, minlength=len(words)))[:-1])


def _normal(text: str) -> str:
    if not text.isascii():
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # no final form of sigma
    return text.lower()


def compile_lexicon(words: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Minimal acyclic transducer of the words with their token ids.

    States with equal continuations are one state. An arc's output is the number of words that come
    before it in its state, so outputs add up to the word's number in sorted order.
    """
    coded = sorted((w.encode(), ids) for w, ids in words.items())
    registered: dict[tuple, int] = {}
    sizes: list[int] = []
    path: list[tuple[bool, list]] = [(False, [])]  # of the last word: final, arcs

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            key = (final, tuple(arcs))
            if key not in registered:
                registered[key] = len(sizes)
                sizes.append(final + sum(sizes[to] for _, to in arcs))
            path[-1][1][-1] = (path[-1][1][-1][0], registered[key])

    before = b""
    for word, _ in coded:
        same = len(os.path.commonprefix([before, word]))
        close(same)
        for byte in word[same:]:
            path[-1][1].append((byte, -1))
            path.append((False, []))
        path[-1] = (True, path[-1][1])
        before = word
    close(0)
    registered[False, tuple(path[0][1]), "root"] = root = len(sizes)
    arcs, final = [], np.zeros(root + 1, bool)
    for key, state in registered.items():
        final[state], passed = key[0], int(key[0])
        for byte, to in key[1]:
            arcs.append((state << 8 | byte, to, passed))
            passed += sizes[to]
    key, to, output = np.array(sorted(arcs), np.int64).reshape(-1, 3).T
    return {"key": key, "to": to, "output": output, "final": final, "root": np.array([root]),
            "ids": np.concatenate([i for _, i in coded]) if coded else np.zeros(0, "<u4"),
            "cut": np.concatenate(([0], np.cumsum([len(i) for _, i in coded]))).astype(np.int64)}


class Lexicon:
    """A compiled lexicon, memory-mapped from a file of its arrays."""

    def __init__(self, path: str):
        sizes = json.loads(Path(path + ".json").read_text())
        data = np.memmap(path, np.uint8, "r")
        for name, (kind, a, b) in sizes.items():
            setattr(self, name, data[a:b].view(kind))

    @staticmethod
    def save(arrays: dict[str, np.ndarray], path: str) -> None:
        at, sizes = 0, {}
        with open(path, "wb") as out:
            for name, x in arrays.items():
                raw = np.ascontiguousarray(x).tobytes()
                sizes[name] = (x.dtype.str, at, at + len(raw))
                out.write(raw + bytes(-len(raw) % 8))
                at += len(raw) + -len(raw) % 8
            out.write(bytes(8))
        Path(path + ".json").write_text(json.dumps(sizes))

    def find(self, words: list[str]) -> np.ndarray:
        """Number of each word, or -1; all words take one step along their arcs at a time."""
        coded = [w.encode() for w in words]
        sizes = np.array([len(w) for w in coded], np.int64)
        data, start = np.frombuffer(b"".join(coded), np.uint8), np.cumsum(sizes) - sizes
        state, total = np.full(len(words), self.root[0]), np.zeros(len(words), np.int64)
        live, step = np.arange(len(words)) if len(self.key) else np.zeros(0, np.int64), 0
        out = np.full(len(words), -1)
        while len(live):
            ended = sizes[live] == step
            stop = live[ended]
            stop = stop[self.final[state[stop]]]
            out[stop] = total[stop]
            live = live[~ended]
            key = state[live] << 8 | data[start[live] + step]
            at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            there = self.key[at] == key
            live, at = live[there], at[there]
            state[live] = self.to[at]
            total[live] += self.output[at]
            step += 1
        return out


class Tokenizer:
    """Encodes and decodes with a vocabulary and a lexicon; words already met are kept up to a bound."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of every text; null reads as empty."""
        split = [self.vocabulary.split(t or "") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        known = self.known
        new = list(set(chain.from_iterable(split)) - known.keys())
        number = self.lexicon.find(new)
        rest = []
        for word, n in zip(new, number.tolist(), strict=True):
            if word in self.vocabulary.special:
                known[word] = np.array([self.vocabulary.special[word]], "<u4").tobytes()
            elif n >= 0:
                known[word] = self.lexicon.ids[self.lexicon.cut[n]: self.lexicon.cut[n + 1]].tobytes()
            else:
                rest.append(word)
        if rest:
            known.update(zip(rest, [i.tobytes() for i in self.vocabulary.merge(rest)], strict=True))
        return [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """Tokens of the ids with spaces between them."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def _tokenizer(described: str, name: str) -> Tokenizer:
    return Tokenizer(Vocabulary(described), Lexicon(SparkFiles.get(name)))


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut so that each holds a few megabytes of text, or one text."""
    for batch in batches:
        texts, start, size = batch.column("text"), 0, 0
        for i, n in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
            if size and size + n > _TEXTS_AT_ONCE:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        yield batch.slice(start)


def ship_lexicon(docs: DataFrame, described: str) -> str:
    """Compile the ``LEXICON_WORDS`` most frequent words of ``docs`` and send the file to all executors.

    Returns the file's name. Words that no task meets ``LEAST_COUNT`` times are not counted; they are merged when met.
    """
    spark = docs.sparkSession

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, total = Vocabulary(described), Counter()
        for batch in text_groups(batches):
            for text in batch.column("text").to_pylist():
                total.update(vocabulary.split(text or ""))
            if len(total) > CACHED_WORDS:
                yield _often(total)
                total = Counter()
        yield _often(total)

    words = [r.word for r in docs.select("text").mapInArrow(counted, "word string, n long").groupBy("word")
             .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(LEXICON_WORDS).collect()]
    vocabulary = Vocabulary(described)
    words = [w for w in words if w not in vocabulary.special]
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    Lexicon.save(compile_lexicon(dict(zip(words, vocabulary.merge(words), strict=True)) if words else {}), path)
    for part in (path, path + ".json"):
        spark.sparkContext.addFile(part)
    return name


def _often(total: Counter) -> pa.RecordBatch:
    kept = [(w, n) for w, n in total.items() if n >= LEAST_COUNT]
    return pa.record_batch({"word": pa.array([w for w, _ in kept], pa.string()), "n": pa.array([n for _, n in kept], pa.int64())})


def encode_documents(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``doc_id, ids`` (token ids of the whole text) for every row; null and empty texts have no ids."""
    described = Path(vocabulary_path).read_text(encoding="utf-8")
    name = ship_lexicon(docs, described)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(described, name)
        for batch in text_groups(batches):
            ids = tokenizer.encode(batch.column("text").to_pylist())
            cut = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
            flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()), "ids": pa.ListArray.from_arrays(cut, flat)})

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def round_trip_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per row ``doc_id, n_tokens, ids_sha256`` (ids as little-endian 32-bit integers) and ``decoded_sha256``."""
    described = Path(vocabulary_path).read_text(encoding="utf-8")
    name = ship_lexicon(docs, described)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(described, name)
        for batch in text_groups(batches):
            ids = tokenizer.encode(batch.column("text").to_pylist())
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids_sha256": pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string()),
                "decoded_sha256": pa.array([hashlib.sha256(tokenizer.decode(i).encode()).hexdigest() for i in ids], pa.string())})

    return docs.select("doc_id", "text").mapInArrow(
        digested, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def word_vocabulary() -> str:
    """Path of the word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def corpus_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode all documents."""
    return round_trip_digests(spark.read.parquet(f"{tables_dir}/documents.parquet"), word_vocabulary())
