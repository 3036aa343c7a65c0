"""Token counts under a unigram model, shared along a trie of words."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.llm.common import prepare

KEPT_WORDS = 200_000


def scores(model: bytes) -> dict[str, float]:
    """Log-probability of each piece of a SentencePiece vocabulary.

    The file orders pieces by how early they were merged, which follows their
    frequency; ranks are turned into probabilities by Zipf's law.
    """
    import sentencepiece
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    plain = [k for k in range(len(pieces)) if not (
        pieces.is_unknown(k) or pieces.is_control(k) or pieces.is_byte(k) or pieces.is_unused(k))]
    total = math.log(sum(1 / rank for rank in range(1, len(plain) + 1)))
    return {pieces.id_to_piece(k): -math.log(rank) - total for rank, k in enumerate(plain, 1)}


def piece_ends(pieces: Iterable[str]) -> set[str]:
    """All strings that some piece ends with; a longer string than these ends no piece."""
    return {piece[k:] for piece in pieces for k in range(len(piece))}


def count_words(words: Iterable[str], pieces: dict[str, float], ends: set[str]) -> dict[str, int]:
    """Tokens in the likeliest segmentation of every word.

    Walking the words in sorted order visits their trie depth first. ``best``
    and ``tokens`` hold the forward score and token count of every prefix on
    the path to the current node, so a prefix that words share is scored once.
    Equal scores take fewer tokens. A character outside the vocabulary costs
    one token for each UTF-8 byte. ``ends`` are :func:`piece_ends`.
    """
    rare = min(pieces.values(), default=0.0) - 10
    get, best, tokens, counts, last = pieces.get, [0.0], [0], {}, ""
    for word in sorted(words):
        shared = 0
        for x, y in zip(last, word):
            if x != y:
                break
            shared += 1
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            top = None
            for start in range(end - 1, -1, -1):
                part = word[start:end]
                if part not in ends:
                    break
                score = get(part)
                if score is not None:
                    score += best[start]
                    if top is None or score > top or score == top and tokens[start] + 1 < fewest:
                        top, fewest = score, tokens[start] + 1
            if word[end - 1] not in pieces:
                size = len(word[end - 1].encode("utf-8", "surrogatepass"))
                if top is None or best[end - 1] + rare * size > top:
                    top, fewest = best[end - 1] + rare * size, tokens[end - 1] + size
            best.append(top)
            tokens.append(fewest)
        counts[word] = tokens[-1]
        last = word
    return counts


@lru_cache(maxsize=1)
def _known(model: bytes) -> tuple[dict[str, float], set[str], dict[str, int]]:
    """The pieces, their ends and the counts so far; a worker keeps them from task to task."""
    pieces = scores(model)
    return pieces, piece_ends(pieces), {}


def _count(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    pieces, ends, known = _known(model.value)
    for batch in batches:
        texts = [("▁" + (t or "").replace(" ", " ▁")).split() for t in batch.column("text").to_pylist()]
        texts = [[w for w in words if w != "▁"] for words in texts]
        if len(known) > KEPT_WORDS:
            known.clear()
        known.update(count_words({w for words in texts for w in words} - known.keys(), pieces, ends))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_words": pa.array(map(len, texts), pa.int64()),
            "n_tokens": pa.array([sum(map(known.__getitem__, words)) for words in texts], pa.int64())})


def token_counts(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Count the unigram tokens of every text of ``docs`` (``doc_id`` long, ``text``).

    ``model_path`` is a SentencePiece file that the driver can read, by default
    ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR``. Returns ``doc_id``,
    ``n_words`` (between white space) and ``n_tokens``, both 0 for null and empty
    texts; repeated rows are counted each. Words are counted where they are read: no
    row is shuffled.
    """
    spark = docs.sparkSession
    prepare(spark)
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        partial(_count, model=model), "doc_id long, n_words long, n_tokens long")
