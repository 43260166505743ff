"""Toxicity of whole texts, by a weighted grammar of clauses.

Words are read as symbols: insult, threat, target, negation, reported speech, other words
and the end of a clause.  Three small transducers rewrite these symbols one after another.
The first marks offences that are denied, the second those that are only reported, the
third those aimed at someone.  They are composed into one, which passes over every clause
that holds an offence.  A text's score is a logistic function of how often each marked
offence matched.

The vocabulary starts from short lists and grows by what labelled texts show: word
beginnings that toxic texts share and others lack.  Those mostly followed by a target are
threats ("I will ... you"), the others insults.  The weights start from given values and
move as far as other labelled texts ask for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.llm import words as w
from joinery.llm.near_duplicates import sketches

# Words of each kind in English, German, French and Spanish; the longer ones also stand for what begins with them.
VOCABULARY = {
    "insult": """idiot moron stupid imbecile loser scum worthless pathetic disgusting trash clown dumbass
                 dumm trottel abschaum versager widerlich imbécile stupide minable ordure débile
                 idiota estúpido imbécil basura escoria patético""",
    "threat": """kill murder strangle stab töten umbringen erschlagen tuer égorger massacrer matar asesinar degollar""",
    "target": """you your they them he she him her these those du dich euch ihr sie tu toi vous ils elles tú ti ellos ellas usted""",
    "negation": """not no never isn aren wasn nicht kein keine nie pas jamais nunca jamás""",
    "report": """said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó""",
}
OTHER, END = "other", "end"
SYMBOLS = [OTHER, *VOCABULARY, END]
OFFENCES = ("insult", "threat")
MARKS = ("plain", "denied", "reported", "aimed")
FEATURES = [(m, o) for o in OFFENCES for m in MARKS]
START_WEIGHTS = np.array([2.5, 0.5, 0.5, 3.0, 1.5, 0.0, 0.5, 3.0])
START_BIAS = -3.0

TRAINING_DOCUMENTS = 20_000     # labelled texts used are at most so many, chosen by a hash of their id
BEGINNINGS = range(4, 9)        # lengths of word beginnings that may be learned, in bytes
LEAST_TEXTS = 5                 # toxic texts that must share a beginning
LEAST_SHARE = 0.75              # of the texts with it that must be toxic
LEAST_LEADING = 0.5             # of these, with a target soon after it, beyond which it is a threat and no insult
MOST_LEARNED = 20_000
REACH = 3                       # words over which a negation holds

_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n()")] = True
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Transducer:
    """Rewrites symbols: ``arcs[state, symbol]`` is the next state and the symbol written."""

    start: object
    arcs: dict = field(default_factory=dict)

    def then(self, other: "Transducer") -> "Transducer":
        """The transducer that applies this one and gives what it writes to ``other``."""
        both = Transducer((self.start, other.start))
        reads, waiting, seen = {s for _, s in self.arcs}, [both.start], {both.start}
        while waiting:
            mine, its = state = waiting.pop()
            for symbol in reads:
                if (mine, symbol) in self.arcs:
                    after, written = self.arcs[mine, symbol]
                    its_after, written = other.arcs.get((its, written), (its, written))
                    both.arcs[state, symbol] = (after, its_after), written
                    if (after, its_after) not in seen:
                        seen.add((after, its_after))
                        waiting.append((after, its_after))
        return both


def _denying() -> Transducer:
    out = Transducer(0)
    for left in range(REACH + 1):
        for s in SYMBOLS:
            after = REACH if s == "negation" else 0 if s == END else max(left - 1, 0)
            out.arcs[left, s] = after, ("denied", s) if left and s in OFFENCES else s
    return out


def _reporting() -> Transducer:
    out = Transducer(False)
    for on in (False, True):
        for s in [*SYMBOLS, *(("denied", o) for o in OFFENCES)]:
            after = s == "report" or on and s != END
            out.arcs[on, s] = after, ("reported", s) if on and s in OFFENCES else s
    return out


def _aiming() -> Transducer:
    """Holds an offence back until a target follows or the clause ends, unless one came before."""
    out = Transducer((False, None))
    for held in (None, *OFFENCES):
        for s in SYMBOLS:
            waiting = ("plain", held) if held else s
            out.arcs[(False, held), s] = (((False, None), waiting) if s == END else ((True, None), ("aimed", held) if held else s) if s == "target"
                                          else ((False, s), waiting) if s in OFFENCES else ((False, held), s))
            out.arcs[(True, None), s] = (s == END and (False, None) or (True, None)), ("aimed", s) if s in OFFENCES else s
    return out


GRAMMAR = _denying().then(_reporting()).then(_aiming())


def _hashes(terms: list[str]) -> np.ndarray:
    column = pa.array([" ".join(terms)])
    return np.concatenate([w.split(w.Texts(p.rows, _LOWER[p.data], p.bounds), _BETWEEN).hashes for p in w.texts(column)])


@dataclass
class Model:
    terms: np.ndarray       # sorted hashes of words and word beginnings
    symbols: np.ndarray     # the place in SYMBOLS of each
    weights: np.ndarray
    bias: float


def start_model(insults: Iterable[int] = (), threats: Iterable[int] = ()) -> Model:
    """The model before its weights are fitted, with the hashes of learned beginnings."""
    known = {int(h): SYMBOLS.index(kind) for kind, terms in VOCABULARY.items() for h in _hashes(terms.split())}
    known = {int(h): SYMBOLS.index(kind) for kind, found in (("insult", insults), ("threat", threats)) for h in found} | known
    terms = np.array(sorted(known), np.uint64)
    return Model(terms, np.array([known[t] for t in terms.tolist()]), START_WEIGHTS, START_BIAS)


def _begun(part: w.Texts) -> tuple[w.Words, list[np.ndarray]]:
    """The words of a slice in lower case, and the hashes of each and of its beginnings."""
    data = _LOWER[part.data]
    words = w.split(w.Texts(part.rows, data, part.bounds), _BETWEEN)
    return words, [words.hashes, *w.prefix_hashes(data, words, BEGINNINGS)]


def matches(part: w.Texts, model: Model) -> np.ndarray:
    """How often each of FEATURES matches in each row."""
    out = np.zeros((len(part.bounds) - 1, len(FEATURES)))
    words, begun = _begun(part)
    symbols = np.zeros(len(words.hashes), np.int64)
    for hashes in reversed(begun):
        at = np.minimum(np.searchsorted(model.terms, hashes), len(model.terms) - 1)
        symbols = np.where(model.terms[at] == hashes, model.symbols[at], symbols)
    clause = np.cumsum(_BREAKS[part.data])[words.begin] + words.row_of_each() if len(symbols) else symbols
    offends = np.isin(symbols, [SYMBOLS.index(o) for o in OFFENCES])
    chosen = np.flatnonzero(np.isin(clause, clause[offends]))
    ends = np.flatnonzero(np.diff(clause[chosen], append=-1)) + 1          # each clause closes with END
    rows = np.insert(words.row_of_each()[chosen], ends, words.row_of_each()[chosen][ends - 1])
    place, state = {f: i for i, f in enumerate(FEATURES)}, GRAMMAR.start
    for row, symbol in zip(rows.tolist(), np.insert(symbols[chosen], ends, SYMBOLS.index(END)).tolist()):
        state, written = GRAMMAR.arcs[state, SYMBOLS[symbol]]
        if written in place:
            out[row, place[written]] += 1
    return out


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts, toxic texts, and toxic texts with a target soon after it, each word and beginning stands."""
    targets = np.sort(_hashes(VOCABULARY["target"].split()))
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        for part in w.texts(batch.column(0)):
            words, begun = _begun(part)
            row = words.row_of_each()
            before = np.concatenate([[0], np.cumsum(np.isin(words.hashes, targets))])
            leads = before[np.minimum(np.arange(len(row)) + 1 + REACH, words.bounds[row + 1])] > before[1:]
            pairs, own = np.unique(np.stack([np.concatenate(begun), np.tile(row, len(begun)).astype(np.uint64)]), axis=1, return_inverse=True)
            leads = np.bincount(own.ravel(), np.tile(leads, len(begun)), pairs.shape[1]) > 0
            terms, at = np.unique(pairs[0], return_inverse=True)
            bad = toxic[part.rows][pairs[1].astype(np.int64)]
            sums = [np.bincount(at, x, len(terms)).astype(np.int64) for x in (np.ones(len(at)), bad, bad * leads)]
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), *map(pa.array, sums)], ["term", "texts", "toxic", "leads"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds a sketch value that near copies tend to share."""
    for batch in batches:
        for part in w.texts(batch.column(0)):
            words = w.split(part)
            key = w.range_hashes(words.hashes, words.bounds[:-1], words.bounds[1:])
            rows, values = sketches(words)
            key[rows] = values[:, 0]
            own = batch.slice(part.rows.start, part.rows.stop - part.rows.start)
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array(key.view(np.int64))], ["text", "toxic", "half", "key"])


def _matched(model: Model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in w.texts(batch.column(0)):
            found = matches(part, model)
            own = batch.column(1).slice(part.rows.start, part.rows.stop - part.rows.start)
            yield pa.RecordBatch.from_arrays([own, pa.array(list(found))], ["toxic", "found"])


def _scores(found: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(np.log1p(found) @ weights + bias, -30, 30)))


def _fitted(found: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method, held near the starting weights."""
    x = np.column_stack([np.log1p(found), np.ones(len(found))])
    start = np.append(START_WEIGHTS, START_BIAS)
    weights = start.copy()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - (weights - start)
        weights = weights + np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.eye(x.shape[1]), slope)
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Learn vocabulary and weights from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    One half of the labelled texts gives the vocabulary, the other the weights.  Of near
    copies about one is used.  Rows with a NULL are left out; without labels the starting
    model stays.
    """
    labels = labels.select(F.col("doc_id").alias("_labelled"), F.col("toxic").cast("int").alias("toxic")).dropna()
    labels = labels.groupBy("_labelled").agg(F.max("toxic").alias("toxic"))
    labels = labels.orderBy(F.xxhash64("_labelled"), "_labelled").limit(TRAINING_DOCUMENTS)
    known = docs.join(F.broadcast(labels), F.col(f"`{id_col}`") == F.col("_labelled"))
    known = known.select(F.col(f"`{text_col}`").cast("string").alias("text"), "toxic", F.pmod(F.hash("_labelled"), F.lit(2)).alias("half"))
    known = known.mapInArrow(_keys, "text string, toxic int, half int, key long")
    known = known.groupBy("key").agg(F.min(F.struct("text", "toxic", "half")).alias("row")).select("row.*").persist()   # the same row in every run
    terms = (known.where("half = 0").select("text", "toxic").mapInArrow(_term_counts, "term long, texts long, toxic long, leads long")
             .groupBy("term").agg(*[F.sum(c).alias(c) for c in ("texts", "toxic", "leads")])
             .where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= LEAST_SHARE * F.col("texts")))
             .orderBy(F.desc("toxic"), "term").limit(MOST_LEARNED).toPandas())
    found, threat = terms["term"].to_numpy(np.int64).view(np.uint64), (terms["leads"] > LEAST_LEADING * terms["toxic"]).to_numpy(bool)
    model = start_model(found[~threat], found[threat])
    rows = known.where("half = 1").select("text", "toxic").mapInArrow(partial(_matched, model), "toxic int, found array<double>").collect()
    known.unpersist()
    if rows:
        model.weights, model.bias = _fitted(np.array([r.found for r in rows]), np.array([r.toxic for r in rows]))
    return model


def _judged(text_col: str, model: Model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = [_scores(matches(part, model), model.weights, model.bias) for part in w.texts(batch.column(text_col))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*scores, np.zeros(0)]))], [*batch.schema.names, "score"])


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score`` from 0 to 1, higher for texts that are likelier toxic, replacing an input
    column of that name.  NULL and empty texts have the score of a text without offences."""
    docs = docs.drop(*{"score"} - {text_col})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(partial(_judged, text_col, model), f"{schema}, score double")
