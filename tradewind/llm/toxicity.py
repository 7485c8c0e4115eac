"""Toxicity of whole texts, after undoing disguises of words.

Writers hide insults by look-alike characters (``1d10t``), by spacing
(``i d i o t``, ``id iot``, ``id-iot``) and by repetition (``idiooot``).
Disguised text is a lattice: a character stands for itself, for a letter it
looks like, or for nothing, and a space or mark ends a word or doesn't.  The
Viterbi path under a character model of the corpus restores the words.

Scores come from a lexicon of words and word beginnings that labelled toxic
texts use and clean ones don't.  Only places whose letters can give such a
term are decoded; the others can't change a score.
"""

from __future__ import annotations

import math
import re
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.common import fold_of, in_slices, per_worker, read_table
from tradewind.llm.quality import labelled
from tradewind.session import materialize

#: Letters that look-alike characters may stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c"}
#: Costs, in nats: a look-alike for its letter or for a word's end; and for nothing: a look-alike, a mark, a letter of a long run, of a pair.
SWAPPED, LOOKALIKE_ENDS, LOOKALIKE_DROPPED, MARK_DROPPED, RUN_DROPPED, PAIR_DROPPED = 1.0, 4.0, 12.0, 0.5, 0.2, 6.0
#: Costs of a space that ends no word: between single characters, and beside a longer part.
SPACED_OUT, SPLIT = 2.0, 7.0
#: Letters that the character model looks back, weight of the shorter context, and chance of a letter never seen.
LOOK_BACK, SHORTER, UNSEEN = 4, 1.0, 1e-4
#: Cells that count letter sequences.  All sequences count; those that share a cell add up, so the model's size is fixed.
CELLS = 1 << 20
#: Labelled texts to learn from at most, the same ones in every run.
TRAINING_DOCUMENTS = 30_000
#: Lengths of word beginnings that may enter the lexicon.
BEGINNINGS = (4, 5, 6)
#: Share of texts with an insult that are labelled toxic, the least share for a term, and log odds that any given term is one.
HIT, LEAST_SHARE, PRIOR = 0.97, 0.9, -9.0
REMEMBERED = 500_000
#: Bytes of text to split into tokens at once.
SLICE_BYTES = 2 << 20

_TAIL = re.compile(r"(?:([^\w\s])\1+|[^\w\s$@+|])+$")
_HEAD = re.compile(r"^[^\w\s$@!|+(]+")
_REPEAT = re.compile(r"(.)\1")
_REPEATS = re.compile(r"(.)\1+")
_SPACED = re.compile(r"(?<= )\S \S(?: \S)+(?= )")
_PARTS = re.compile(r"[\W_]")
_SAME_SHAPE = str.maketrans({"l": "i"} | {char: letters[0] for char, letters in LOOKALIKES.items()})


#: An odd number whose powers spread the letters of a sequence over 64 bits; the upper 20 of them are its cell.
_SPREAD = 0x9E3779B97F4A7C15


def _cell(letters: str) -> int:
    spread = 0
    for letter in letters:
        spread = (spread + ord(letter)) * _SPREAD % (1 << 64)
    return spread * CELLS >> 64


def letter_sequences(words: dict[str, int]) -> np.ndarray:
    """How often each cell's letter sequences occur in words, given with their counts; ``<`` and ``>`` are a word's edges."""
    counts = np.zeros(CELLS)
    known = [word for word in words if word.isalpha()]
    lengths = np.fromiter(map(len, known), np.int64, len(known)) + 2
    times = np.fromiter(map(words.__getitem__, known), np.float64, len(known))
    counts[_cell("")] = times @ (lengths - 1)
    # In parts of about a million letters, so that what is worked out for each letter stays small
    parts = np.flatnonzero(np.diff(np.cumsum(lengths) >> 20, prepend=-1))
    for start, end in zip(parts, [*parts[1:], len(known)]):
        letters = np.frombuffer("".join(f"<{word}>" for word in known[start:end]).encode("utf-32-le"), np.uint32).astype(np.uint64)
        left = np.repeat(np.cumsum(lengths[start:end]), lengths[start:end]) - np.arange(len(letters))
        weights = np.repeat(times[start:end], lengths[start:end])
        spread = np.zeros(len(letters), np.uint64)
        for length in range(1, LOOK_BACK + 2):
            # Sequences of this length, by their first letter; those that would run past their word's end go
            spread = (spread[: len(letters) - length + 1] + letters[length - 1 :]) * np.uint64(_SPREAD)
            inside = left[: len(spread)] >= length
            cells = (spread[inside] >> np.uint64(65 - CELLS.bit_length())).view(np.int64)
            counts += np.bincount(cells, weights[: len(spread)][inside], CELLS)
    return counts.astype(np.int64)


def split_texts(texts: pa.Array) -> pa.ListArray:
    """Lower-case tokens of each text; a null text has none."""
    return pc.utf8_split_whitespace(pc.utf8_lower(pc.utf8_trim_whitespace(texts.fill_null(""))))


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


class Restorer:
    """Finds the plain words behind disguised text; ``counts`` are those of :func:`letter_sequences`."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts
        self.costs: dict[str, float] = {}

    def count(self, letters: str) -> int:
        """How often a letter sequence occurs in the corpus."""
        return int(self.counts[_cell(letters)])

    def step(self, before: str, letter: str) -> float:
        """Cost of ``letter`` after the letters ``before``."""
        if (known := self.costs.get(before + letter)) is not None:
            return known
        chance = UNSEEN
        for start in range(len(before), -1, -1):
            context = before[start:]
            chance = (self.count(context + letter) + SHORTER * chance) / (self.count(context) + SHORTER)
        if len(self.costs) > REMEMBERED:
            self.costs.clear()
        self.costs[before + letter] = cost = -math.log(min(chance, 1.0))
        return cost

    @staticmethod
    def choices(text: str, i: int) -> list[tuple[str, float]]:
        """What character ``i`` may stand for, with costs: a letter, a word's end (a space), or nothing."""
        char = text[i]
        if char.isalpha():
            apart = 2 if i and not text[i - 1].isalnum() else 1
            if i < apart or text[i - apart] != char:
                return [(char, 0.0)]
            around = text[max(i - 2 * apart, i % apart) : i + 2 * apart + 1 : apart]
            return [(char, 0.0), ("", RUN_DROPPED if char * 3 in around else PAIR_DROPPED)]
        if char in LOOKALIKES:
            return [*((letter, SWAPPED) for letter in LOOKALIKES[char]), (" ", LOOKALIKE_ENDS), ("", LOOKALIKE_DROPPED)]
        if char.isspace():
            spaced_out = text[i - 2 : i - 1] in ("", " ") and text[i + 2 : i + 3] in ("", " ")
            return [(" ", 0.0), ("", SPACED_OUT if spaced_out else SPLIT)]
        return [(" ", 0.0), ("", MARK_DROPPED)]

    def decode(self, text: str) -> list[str]:
        """The likeliest words behind lower-case text."""
        # By the letters that the next one depends on: cost, and what was read, last letter first
        paths: dict[str, tuple[float, tuple | None]] = {"<": (0.0, None)}
        for i in range(len(text)):
            reached: dict[str, tuple[float, tuple | None]] = {}
            for letter, extra in self.choices(text, i):
                for before, (cost, read) in paths.items():
                    cost += extra
                    if letter == " ":
                        after = "<"
                        if before != "<":
                            cost += self.step(before, ">")
                    elif letter:
                        after = (before + letter)[-LOOK_BACK:]
                        cost += self.step(before, letter)
                    else:
                        after = before
                    if after not in reached or cost < reached[after][0]:
                        reached[after] = cost, (letter, read) if letter else read
            paths = reached
        read = min(((cost + (self.step(before, ">") if before != "<" else 0.0), read) for before, (cost, read) in paths.items()), key=lambda path: path[0])[1]
        letters = []
        while read:
            letter, read = read
            letters.append(letter)
        return "".join(reversed(letters)).split()

    def words(self, text: str) -> list[str]:
        """Plain words behind a lower-case token, or behind several with spaces between."""
        if word := undisguised(text):
            return [word]
        core = _HEAD.sub("", _TAIL.sub("", text))
        return self.decode(core) if any(map(str.isalpha, core)) else []


def undisguised(token: str) -> str:
    """The word of a lower-case token that can't be read in another way, else ''."""
    core = token if token.isalpha() else _HEAD.sub("", _TAIL.sub("", token))
    return core if core.isalpha() and not _REPEAT.search(core) else ""


def spaced_runs(text: str) -> list[str]:
    """Runs of three or more single characters with spaces between, in text with single spaces."""
    return _SPACED.findall(f" {text} ")


def _terms(word: str) -> list[str]:
    """A word and its beginnings, which are marked by a star."""
    return [word, *(word[:n] + "*" for n in BEGINNINGS if len(word) >= n)]


def letter_counts(texts: DataFrame) -> np.ndarray:
    """Counts of all letter sequences within the words of ``text``, by cell."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(CELLS, np.int64)
        words: Counter[str] = Counter()
        for batch in in_slices(batches, 0, SLICE_BYTES):
            found = split_texts(batch.column(0)).flatten().value_counts()
            words.update(dict(zip(_strings(found.field("values")), found.field("counts").to_numpy().tolist())))
            if len(words) > REMEMBERED:
                counts += letter_sequences(words)
                words.clear()
        counts += letter_sequences(words)
        cells = counts.nonzero()[0]
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": counts[cells]})

    rows = texts.select("text").mapInArrow(counted, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(CELLS, np.int64)
    counts[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _text_counts(texts: DataFrame, terms_of: Callable[[], Callable[[str], Iterable[str]]], settings: bool = False) -> DataFrame:
    """``(term, texts)``: in how many texts a term occurs; with ``settings``, also after how many different words, as marked in 63 bits.

    ``terms_of`` makes, in each task, the function that gives a token's terms.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = lru_cache(REMEMBERED)(terms_of())
        counts: Counter[str] = Counter()
        seen: Counter[str] = Counter()
        for batch in in_slices(batches, 0, SLICE_BYTES):
            for tokens in split_texts(batch.column(0)).to_pylist():
                tokens += spaced_runs(" ".join(tokens))
                terms = {term: last for token, last in dict(zip(tokens, ["", *tokens])).items() for term in found(token)}
                counts.update(terms.keys())
                if settings:
                    for term, last in terms.items():
                        seen[term] |= 1 << zlib.crc32(last.encode()) % 63
        terms = list(counts)
        for start in range(0, len(terms), 10_000):
            part = terms[start : start + 10_000]
            yield pa.RecordBatch.from_pydict({"term": part, "texts": [counts[term] for term in part], "seen": [seen[term] for term in part]})

    rows = texts.select("text").mapInArrow(counted, "term string, texts long, seen long").groupBy("term")
    return rows.agg(F.sum("texts").alias("texts"), F.bit_count(F.bit_or("seen")).alias("settings")) if settings else rows.agg(F.sum("texts").alias("texts"))


def learn_lexicon(texts: DataFrame, restorer: Restorer) -> dict[str, float]:
    """For terms that are likely insults, the share of texts with the term that are toxic.

    ``texts`` has ``(text, label)``.  Toxic texts count for a term by the
    different words that precede it, so the many copies of one text don't make
    all its words look toxic.  Clean texts are scaled by the same factor, so
    equal shares count alike however many texts there are.

    Clean texts only speak against a term.  So their undisguised words are
    counted first, and disguises are then undone for the few terms left.
    """
    totals = {int(r.label): r["count"] for r in texts.groupBy("label").count().collect()}
    toxic, everything = totals.get(1, 0), sum(totals.values())
    if not toxic:
        return {}
    usual = min(toxic / everything, 0.9)
    clean = texts.where("label = 0")

    def likely(terms: DataFrame, against: DataFrame) -> DataFrame:
        n, settings, others = F.col("texts"), F.col("settings"), F.coalesce("others", F.lit(0))
        odds = PRIOR + F.least(n, settings) / n * (n * math.log(HIT / usual) + others * math.log((1 - HIT) / (1 - usual)))
        share = (n + 0.5) / (n + others + 0.5)
        joined = terms.join(against.withColumnRenamed("texts", "others"), "term", "left")
        return joined.where((odds >= 0) & (share >= LEAST_SHARE)).select("term", "texts", "settings", share.alias("share"))

    def all_terms() -> Callable[[str], list[str]]:
        return lambda token: [term for word in restorer.words(token) for term in _terms(word)]

    def undisguised_terms() -> Callable[[str], list[str]]:
        return lambda token: _terms(word) if (word := undisguised(token)) else []

    left = materialize(likely(_text_counts(texts.where("label = 1"), all_terms, settings=True), _text_counts(clean, undisguised_terms)), "terms")
    terms = dict.fromkeys((r.term for r in left.collect()), 1.0)
    if not terms:
        return {}
    found = likely(left.drop("share"), _text_counts(clean, lambda: TokenWeights(restorer, terms).terms))
    return {r.term: r.share for r in found.collect()}


def shape(text: str) -> str:
    """Letters that disguises leave alike: look-alikes as letters, no marks, no repetition."""
    return _REPEATS.sub(r"\1", "".join(char for char in text.translate(_SAME_SHAPE) if char.isalpha()))


def _ascii_shapes() -> np.ndarray:
    """For each byte of UTF-8, the number of the letter that :func:`shape` makes of it, 0 if it drops it, 32 if that takes a closer look."""
    numbers = np.zeros(256, np.uint8)
    for byte in range(128):
        letter = shape(chr(byte))
        numbers[byte] = 32 if letter and not chr(byte).isalnum() else ord(letter) - 96 if "a" <= letter <= "z" else 0
    numbers[128:] = 32
    return numbers


def _first_four(letters: str) -> int:
    """Up to four plain letters as digits of a number, filled up with zeros."""
    return sum(ord(letter) - 96 << 5 * (3 - i) for i, letter in enumerate(letters[:4]))


class Openings(dict):
    """For each token, the shape of its last part if a term may begin there and go on in the next token, else ''."""

    def __init__(self, terms: Iterable[str]) -> None:
        self.terms = {shape(term) for term in terms} - {""}
        self.lengths = sorted(set(map(len, self.terms)))
        self.heads = {term[:n] for term in self.terms for n in range(1, len(term))}
        # By the number of a token's first four letters: whether a term can begin there
        self.firsts = np.zeros(1 << 20, bool)
        for letters in self.terms | self.heads:
            if re.fullmatch("[a-z]+", letters[:4]):
                first = _first_four(letters)
                self.firsts[first : first + (1 << 5 * max(4 - len(letters), 0) if letters in self.terms else 1)] = True

    def begins(self, letters: str) -> bool:
        """Whether a term's shape begins ``letters``."""
        return any(letters[:n] in self.terms for n in self.lengths)

    def worth_a_look(self, tokens: pa.StringArray) -> np.ndarray:
        """For each token, False if it surely gives no term and opens none, as its first four letters show."""
        ends = np.frombuffer(tokens.buffers()[1], np.int32)[tokens.offset :][: len(tokens) + 1]
        data = np.frombuffer(tokens.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        token_of = np.repeat(np.arange(len(tokens)), np.diff(ends))
        numbers = _SHAPES[data]
        look = np.zeros(len(tokens), bool)
        look[token_of[numbers == 32]] = True
        # Marks between letters divide a token into parts
        look[token_of[1:][(numbers[:-1] == 0) & (numbers[1:] > 0) & (token_of[:-1] == token_of[1:])]] = True

        letters, token_of = numbers[numbers > 0].astype(np.int32), token_of[numbers > 0]
        new = np.ones(len(letters), bool)
        new[1:] = (letters[1:] != letters[:-1]) | (token_of[1:] != token_of[:-1])
        letters, token_of = letters[new] & 31, token_of[new]
        four = letters << 15
        for i in (1, 2, 3):
            four[:-i] += np.where(token_of[i:] == token_of[:-i], letters[i:], 0) << 5 * (3 - i)
        first = np.diff(token_of, prepend=-1) > 0
        look[token_of[first][self.firsts[four[first]]]] = True
        return look

    def possible(self, text: str) -> bool:
        """Whether any path through the lattice of ``text`` can have a word that begins like a term."""
        if not self.terms:
            return False
        letters, starts = [], {0}
        for char in text:
            same = char.translate(_SAME_SHAPE)
            if same.isalpha() and letters[-1:] != [same]:
                letters.append(same)
            if not char.isalnum():
                # The next letter may repeat the last one, or be one that the mark stands for
                starts |= {len(letters), max(len(letters) - 1, 0)}
        whole = "".join(letters)
        return any(self.begins(whole[start : start + self.lengths[-1]]) for start in starts)

    def __missing__(self, token: str) -> str:
        last = shape(_PARTS.split(_TAIL.sub("", token))[-1])
        opening = last if last in self.heads and not self.begins(last) else ""
        if len(token) < 64:
            self[token] = opening
        return opening

    def joined(self, tokens: list[str], starts: Iterable[int]) -> list[str]:
        """Neighbouring tokens that give a term if the spaces between them are dropped, with all single characters around them.

        ``starts`` are the places of tokens where a term may begin.
        """
        found, done, taken = [], 0, 0
        for i in starts:
            if i < done:
                continue
            letters = opening = self[tokens[i]]
            for j in range(i + 1, len(tokens)):
                letters = shape(letters + tokens[j])
                if letters == opening == self[tokens[j]]:
                    # A repeated token: starting there would give the same letters
                    done = j + 1
                    continue
                if self.begins(letters):
                    first, end = i, j + 1
                    while first > taken and len(tokens[first - 1]) == 1:
                        first -= 1
                    while end < len(tokens) and len(tokens[end]) == 1:
                        end += 1
                    found.append(" ".join(tokens[first:end]))
                    done = taken = end
                    break
                if letters not in self.heads:
                    break
        return found


_SHAPES = _ascii_shapes()


class TokenWeights(dict):
    """For each token, the log by which it lowers the odds that a text is clean; worked out when first asked for."""

    def __init__(self, restorer: Restorer, lexicon: dict[str, float]) -> None:
        self.restorer, self.lexicon = restorer, lexicon
        self.openings = Openings(lexicon)

    def terms(self, token: str) -> list[str]:
        """Terms of the lexicon behind a token, or behind several with spaces between."""
        if word := undisguised(token):
            words = [word]
        else:
            words = self.restorer.words(token) if self.openings.possible(token) else []
        return [term for word in words for term in _terms(word) if term in self.lexicon]

    def __missing__(self, token: str) -> float:
        found = self.terms(token)
        weight = -math.log(1 - HIT * max(map(self.lexicon.__getitem__, found))) if found else 0.0
        if len(token) < 64:
            self[token] = weight
        return weight

    def of(self, texts: pa.Array) -> np.ndarray:
        """For each text, the weight of all its different tokens, and of those that belong together."""
        for remembered in (self, self.openings):
            if len(remembered) > REMEMBERED:
                remembered.clear()
        split = split_texts(texts)
        tokens = split.flatten().dictionary_encode()
        words, codes = _strings(tokens.dictionary), tokens.indices.to_numpy()
        lengths = pc.list_value_length(split).to_numpy()
        ends = np.cumsum(lengths)
        text_of = np.repeat(np.arange(len(texts)), lengths)

        look = self.openings.worth_a_look(tokens.dictionary).nonzero()[0].tolist()
        weights, opening = np.zeros(len(words)), np.zeros(len(words), bool)
        for code in look:
            weights[code], opening[code] = self[words[code]], self.openings[words[code]] != ""
        found = (weights[codes] > 0).nonzero()[0]
        pairs = np.unique(np.stack([text_of[found], codes[found]]), axis=1)
        total = np.bincount(pairs[0], weights[pairs[1]], len(texts))

        starts = opening[codes].nonzero()[0]
        with_starts, first = np.unique(text_of[starts], return_index=True)
        for text, places in zip(with_starts.tolist(), np.split(starts, first[1:])):
            begin = ends[text] - lengths[text]
            joined = self.openings.joined([words[code] for code in codes[begin : ends[text]].tolist()], (places - begin).tolist())
            total[text] += sum(map(self.__getitem__, set(joined)))
        return total


@dataclass(frozen=True)
class ToxicityModel:
    """What was learned: the restorer of words, the lexicon, and the share of toxic texts that no word of it shows."""

    restorer: Restorer
    lexicon: dict[str, float]
    rest: float
    version: str = field(default_factory=lambda: uuid.uuid4().hex)

    def score(self, texts: pa.Array | list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text."""
        weights = per_worker("toxicity", lambda: TokenWeights(self.restorer, self.lexicon), self.version)
        return 1 - (1 - self.rest) * np.exp(-weights.of(pa.array(texts, pa.string())))


def _scored(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(key, score)`` for rows ``(key, text)``."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1, SLICE_BYTES):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(batch.column(1)))], names=["key", "score"])

    return texts.mapInArrow(scored, "key long, score double")


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn the lexicon from the documents that ``labels``, a table of ``(doc_id, label)``, marks, and the letters from all.

    At most :data:`TRAINING_DOCUMENTS` labelled ones are read, chosen by a hash of their id.
    Without toxic examples every score is near 0.
    """
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].alias("text"))
    chosen = labels.where("label in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), "label")
    chosen = materialize(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS), "examples")
    known = materialize(texts.join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int").alias("label")), "example-texts")
    restorer = Restorer(letter_counts(texts))
    lexicon = learn_lexicon(known, restorer)
    model = ToxicityModel(restorer, lexicon, 0.0)
    plain = _scored(known.select(F.col("label").cast("long").alias("key"), "text"), model).where("score = 0")
    missed = plain.agg(F.sum("key").alias("toxic"), F.count("*").alias("n")).first()
    # The same version: workers go on with the weights that they have worked out
    return replace(model, rest=((missed.toxic or 0) + 0.1) / (missed.n + 10))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, score, predicted)`` for every document; ``score`` is the probability of label 1.

    The model is that of :func:`fit_toxicity`.  A null text counts as empty,
    repeated rows get one score each, and an empty table gives no rows.
    """
    model = fit_toxicity(docs, labels, id_col, text_col)
    scores = _scored(docs.select(docs[id_col].cast("long").alias("key"), docs[text_col].alias("text")), model)
    return scores.select(F.col("key").alias("doc_id"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the rest is held out."""
    scores = toxicity_scores(read_table(spark, folder, "documents"), labelled(spark, folder, "toxic", 4, 2))
    return scores.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
