"""Language identification, word by word, with a linear-chain random field.

Each word has a score per language from its byte trigrams, its affixes and a
hashed lexicon. Learned transitions tie neighbouring words together, and
forward-backward gives each word's probability of each language, so text that
switches language part-way is labelled in parts. A document's language is the
one with the largest mean probability over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feederflow.llm.hashing import SMALL_SLICE_BYTES, text_slices, words_of

UNDETERMINED = "und"
_BITS = 18
_STEPS = 128


@dataclass(frozen=True)
class TrainingSettings:
    """The model is fitted on at most ``documents`` labelled texts, chosen by a
    hash and dealt evenly over the languages; small languages leave their rest
    to the others, and each has one text at least. Texts longer than
    ``longest_text`` characters count as several texts of that length."""

    documents: int = 1500
    longest_text: int = 20_000
    passes: int = 6
    rate: float = 0.5


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature x language
    transitions: np.ndarray


@dataclass
class _Features:
    """Trigram feature of each byte of the words, and three features per word."""

    grams: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    single: list[np.ndarray]
    bounds: np.ndarray


def _slot(x: np.ndarray, kind: int) -> np.ndarray:
    return ((x + np.uint32(kind)) * np.uint32(2654435761) >> np.uint32(32 - _BITS)).astype(np.int32)


def _features(texts: list[bytes]) -> _Features:
    words = words_of(texts)
    data = words.data.astype(np.uint32)
    three = np.zeros(len(data), np.uint32)  # a byte with its neighbours
    three[1:-1] = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    sizes = words.ends - words.starts
    inside = np.repeat(words.starts - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum())
    lexicon = (words.hashes() >> np.uint64(32)).astype(np.uint32)
    head, tail = three[np.minimum(words.starts + 1, len(data) - 1)], three[np.maximum(words.ends - 2, 0)]
    return _Features(
        _slot(three[inside], 0), np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64), sizes.astype(np.float32),
        [_slot(head, 1 << 25), _slot(tail, 1 << 26), _slot(lexicon, 0)], words.bounds)


def _emissions(f: _Features, weights: np.ndarray) -> np.ndarray:
    scores = np.add.reduceat(weights[f.grams], f.starts, axis=0) / f.sizes[:, None]
    for feature in f.single:
        scores += weights[feature]
    return scores


def word_probabilities(emissions: np.ndarray, transitions: np.ndarray, resets: np.ndarray) -> np.ndarray:
    """Each word's probability of each label, given all words of its text."""
    return _passes(emissions, transitions, resets)[0]


def _passes(emissions: np.ndarray, transitions: np.ndarray, resets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each word's probability of each label, given all words
    and given only the words up to it.

    ``resets`` lists the words that begin a text; there the chain starts anew.
    The words are laid out in equal stretches that advance together: one pass
    multiplies each stretch's step matrices, a short scan links the stretches,
    and the forward and backward passes then run in all of them at once.
    """
    words, labels = emissions.shape
    stretches = -(-words // _STEPS)
    e = np.ones((stretches * _STEPS, labels))
    e[:words] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    e = e.reshape(stretches, _STEPS, labels).transpose(1, 0, 2).copy()
    anew = np.zeros(stretches * _STEPS, bool)
    anew[resets] = True
    anew[words:] = True  # what fills the last stretch must not weigh on its words
    anew = anew.reshape(stretches, _STEPS).T.copy()
    step = np.exp(transitions - transitions.max())
    even = np.full((labels, labels), 1 / labels)

    def moved(x: np.ndarray, t: int, matrix: np.ndarray, flat: np.ndarray) -> np.ndarray:
        out = x @ matrix
        if anew[t].any():
            out[anew[t]] = x[anew[t]] @ flat
        return out

    product = np.broadcast_to(np.eye(labels), (stretches, labels, labels)).copy()
    for t in range(_STEPS):
        product = moved(product, t, step, even) * e[t][:, None, :]
        product /= product.sum(axis=(1, 2), keepdims=True)
    into, out = np.full((stretches, labels), 1 / labels), np.full((stretches, labels), 1 / labels)
    for s in range(1, stretches):
        x = into[s - 1] @ product[s - 1]
        into[s] = x / x.sum()
        y = product[-s] @ out[-s]
        out[-s - 1] = y / y.sum()
    forward = np.empty_like(e)
    for t in range(_STEPS):
        into = moved(into, t, step, even) * e[t]
        into /= into.sum(axis=1, keepdims=True)
        forward[t] = into
    known = forward.transpose(1, 0, 2).reshape(-1, labels)[:words].copy()
    for t in range(_STEPS - 1, -1, -1):
        forward[t] *= out
        out = moved(out * e[t], t, step.T, even)
        out /= out.sum(axis=1, keepdims=True)
    both = forward.transpose(1, 0, 2).reshape(-1, labels)[:words]
    return both / both.sum(axis=1, keepdims=True), known


def _expected_moves(after: np.ndarray, known: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """How often each label is expected to follow each one, from ``_passes``."""
    step = np.exp(transitions - transitions.max())
    return step * (known[:-1].T @ (after[1:] / np.maximum(known[:-1] @ step, 1e-300)))


def fit(texts: list[str], languages: list[str], settings: TrainingSettings = TrainingSettings()) -> LanguageModel:
    """A model of the given texts, whose words all carry their text's language.

    Texts follow one another in one chain, so that the transitions also learn
    how a language gives way to another. They are fitted together with the
    other weights, and drawn towards zero so that they stay finite.
    """
    names = sorted(set(languages))
    number = {x: i for i, x in enumerate(names)}
    weights = np.zeros((1 << _BITS, len(names)), np.float32)
    speed = np.full_like(weights, 1e-6)
    transitions = np.zeros((len(names), len(names)))
    move_speed = np.full_like(transitions, 1e-6)
    blocks = []
    for i in range(0, len(texts), 100):
        f = _features([t.encode() for t in texts[i : i + 100]])
        if len(f.sizes):
            truth = np.repeat([number[x] for x in languages[i : i + 100]], np.diff(f.bounds))
            blocks.append((f, np.eye(len(names))[truth]))
    for _ in range(settings.passes if len(names) > 1 else 0):
        for f, truth in blocks:
            after, known = _passes(_emissions(f, weights), transitions, np.array([0]))
            moves = _expected_moves(after, known, transitions) - truth[:-1].T @ truth[1:] + transitions
            wrong = (after - truth).astype(np.float32)
            slope = np.empty_like(weights)
            spread = np.repeat(wrong / f.sizes[:, None], f.sizes.astype(np.int64), axis=0)
            for k in range(len(names)):
                slope[:, k] = np.bincount(f.grams, spread[:, k], 1 << _BITS)
                for feature in f.single:
                    slope[:, k] += np.bincount(feature, wrong[:, k], 1 << _BITS)
            speed += slope**2
            weights -= settings.rate * slope / np.sqrt(speed)
            move_speed += moves**2
            transitions = transitions - settings.rate * moves / np.sqrt(move_speed)
    return LanguageModel(names, weights, transitions)


def train(labelled: DataFrame, settings: TrainingSettings = TrainingSettings(), id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Fit on a bounded sample of rows that have a text and a language."""
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    starts = F.sequence(F.lit(0), F.greatest(F.length(text_col) - 1, F.lit(0)), F.lit(settings.longest_text))
    cut = usable.select(id_col, text_col, F.col(lang_col).cast("string").alias("lang"), F.explode(starts).alias("start"))
    rows = cut.select(F.substring(text_col, F.col("start") + 1, F.lit(settings.longest_text)).alias("text"), "lang", F.xxhash64(id_col, text_col, "start").alias("at"))
    wanted, counts = {}, {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit([], [], settings)
    left = settings.documents
    for i, lang in enumerate(sorted(counts, key=lambda x: (counts[x], x))):
        wanted[lang] = min(counts[lang], max(1, left // (len(counts) - i)))
        left -= wanted[lang]
    # Per language, a range of hashes that holds a few more rows than are wanted,
    # so that little is sorted and the driver gets no more than the sample.
    share = {x: min(1.0, (n + 4 * n**0.5 + 8) / counts[x]) for x, n in wanted.items()}
    limits = F.create_map(*[F.lit(x) for lang in wanted for x in (lang, F.struct(F.lit(int(share[lang] * 2**30)).alias("hash"), F.lit(wanted[lang]).alias("n")))])
    near = rows.withColumn("limit", limits[F.col("lang")]).where(F.shiftrightunsigned("at", 34) <= F.col("limit.hash"))
    ranked = near.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("at", "text")))
    sample = sorted(ranked.where(F.col("rank") <= F.col("limit.n")).select("at", "text", "lang").collect())
    return fit([r.text for r in sample], [r.lang for r in sample], settings)


def _has_letter(text: bytes) -> bool:
    return next(filter(str.isalpha, text.decode()), None) is not None


def _judge(texts: list[bytes | None], model: LanguageModel) -> tuple[list[str], list[float], list]:
    """Per text its language, that one's share of the words, and all shares."""
    names, scores, all_shares = [UNDETERMINED] * len(texts), [0.0] * len(texts), [None] * len(texts)
    known = [i for i, t in enumerate(texts) if t and model.languages and _has_letter(t)]
    if known:
        f = _features([texts[i] for i in known])
        p = word_probabilities(_emissions(f, model.weights), model.transitions, f.bounds[:-1])
        shares = np.add.reduceat(p, f.bounds[:-1], axis=0) / np.diff(f.bounds)[:, None]
        for i, share in zip(known, shares, strict=True):
            names[i], scores[i], all_shares[i] = model.languages[share.argmax()], min(1.0, float(share.max())), share
    return names, scores, all_shares


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every row's whole text.

    Returns the id, ``lang_pred``, ``score`` (the mean probability of that
    language over the words, 0 to 1) and ``shares`` (of all languages of the
    model, in its order). Null texts, texts without a letter and any text under
    a model without languages are ``und`` with score 0. Rows that repeat an id
    are judged one by one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, texts in text_slices(batch, text_col, SMALL_SLICE_BYTES):
                names, scores, shares = _judge(texts, model)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_col)[start:stop], pa.array(names), pa.array(scores, pa.float64()), pa.array(shares, pa.list_(pa.float64()))],
                    [id_col, "lang_pred", "score", "shares"])

    columns = docs.select(F.col(id_col).cast("bigint").alias(id_col), F.col(text_col).cast("string").alias(text_col))
    return columns.mapInArrow(run, f"`{id_col}` bigint, lang_pred string, score double, shares array<double>")


def language_of(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` as in ``identify``, for use as a column."""

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = [], []
            for _, _, texts in text_slices(pa.RecordBatch.from_arrays([batch], ["text"]), "text", SMALL_SLICE_BYTES):
                found = _judge(texts, model)
                names += found[0]
                scores += found[1]
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    # Spark would otherwise judge every text again for each expression that reads the column.
    return judge.asNondeterministic()(text.cast("string"))
