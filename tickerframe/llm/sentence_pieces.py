"""SentencePiece encoding and decoding of whole texts, without loss.

A word with the blank before it is cut into the pieces of a vocabulary whose scores add up to the
most (Viterbi). The distinct words of a batch are sorted, which walks their trie depth-first:
each word takes over the forward scores of the beginning that it shares with the one before.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType
from sentencepiece import SentencePieceProcessor

from tickerframe.llm.common import table

MARK = "▁"  # stands for the blank before a word in vocabularies
#: A word with its blank, a blank alone, or line feeds, which no piece contains.
WORD = re.compile(" ?[^ \n]+| |\n+")
LONG = 60  # longer words are not remembered


class Pieces:
    """A vocabulary: ``scored`` maps a piece to its score and id, ``single`` a byte value to its id."""

    def __init__(self, scored: dict[str, tuple[float, int]], single: list[int]):
        self.single = single
        self.rare = min((s for s, _ in scored.values()), default=0.0) - 10.0  # cost of a byte on its own
        plain = {(" " + p[1:] if p[0] == MARK else p): found for p, found in scored.items() if MARK not in p[1:]}
        #: All endings of pieces, so that a search backwards knows when to stop.
        self.endings: dict[str, tuple[float, int] | None] = {p[i:]: None for p in plain for i in range(len(p))}
        self.endings |= plain
        written = {i: p.replace(MARK, " ").encode() for p, (_, i) in scored.items()}
        written |= {i: bytes([b]) for b, i in enumerate(single)}
        self.written = [written.get(i, b"") for i in range(max(written, default=-1) + 1)]

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Reads a model file.

        A vocabulary made by merging pairs scores its pieces by whole numbers, -1 for the first merge,
        -2 for the second and so on. These are ranks, not log-probabilities, and adding them up would
        favour short pieces; so a piece's probability is taken to fall with its rank, as word
        frequencies do.
        """
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        single = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
        ordinary = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        score = {i: model.get_score(i) for i in ordinary}
        if all(s.is_integer() for s in score.values()):
            score = {i: -math.log(1000 - s) for i, s in score.items()}
        return cls({model.id_to_piece(i): (s, i) for i, s in score.items()}, [single[f"<0x{b:02X}>"] for b in range(256)])

    def segment(self, words: Iterable[str]) -> dict[str, bytes]:
        """The best pieces of each word, as packed ints; of equal cuts the one with the shorter last piece."""
        out, before, ending = {}, "", self.endings.get
        best, last, starts = [0.0], [()], [0]  # by end: forward score, the last piece and its start
        for word in sorted(words):
            same = 0
            for a, b in zip(word, before):  # not strict: the shorter one ends it
                if a != b:
                    break
                same += 1
            more = len(word) + 1 - len(best)
            if more > 0:
                best, last, starts = best + [0.0] * more, last + [()] * more, starts + [0] * more
            for end in range(same + 1, len(word) + 1):
                top, own, at = -math.inf, None, end - 1
                for start in range(end - 1, -1, -1):
                    found = ending(word[start:end], 0)
                    if found:
                        score = best[start] + found[0]
                        if score > top:
                            top, own, at = score, found[1], start
                    elif found == 0:  # no piece ends like this
                        break
                if own is None:
                    raw = word[end - 1].encode("utf-8", "replace")
                    top, own = best[end - 1] + self.rare * len(raw), tuple(self.single[b] for b in raw)
                best[end], last[end], starts[end] = top, own, at
            parts, end = [], len(word)
            while end:
                own = last[end]
                if isinstance(own, tuple):
                    parts += own[::-1]
                else:
                    parts.append(own)
                end = starts[end]
            parts.reverse()
            out[word] = array("i", parts).tobytes()
            before = word
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text that was encoded; unknown ids are skipped."""
        known = ids[(ids >= 0) & (ids < len(self.written))]
        return b"".join(map(self.written.__getitem__, known.tolist())).decode("utf-8", "replace")[1:]


def encode_texts(
    docs: DataFrame, vocabulary: str, text: str = "text", restored: str | None = None, room: int = 1 << 27
) -> DataFrame:
    """``docs`` with ``piece_ids`` (array<int>) in place of the text; null for a null text.

    An empty text has the pieces of one blank, which every text starts with. Texts of any length
    are encoded whole. An input column called ``piece_ids`` is replaced. Each task remembers the
    pieces of the words that it has met until they take up about ``room`` bytes. ``restored`` names
    a column that tells whether decoding the ids gives back the very text (null for a null text).
    """
    made_here = {"piece_ids", (restored or "piece_ids").lower()}
    carried = [f for f in docs.schema if f.name != text and f.name.lower() not in made_here]
    schema = StructType([*carried]).add("piece_ids", ArrayType(IntegerType()))
    schema = schema.add(restored, BooleanType()) if restored else schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known, held = Pieces.load(vocabulary), {}, 0
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                texts = [t if t is None else WORD.findall(" " + t) for t in batch.column(0).to_pylist()]
                if held > room:
                    known, held = {}, 0
                new = pieces.segment({w for words in texts if words for w in words if w not in known})
                known |= new
                packed = [None if t is None else b"".join(map(known.__getitem__, t)) for t in texts]
                for w in new:
                    if len(w) > LONG:
                        del known[w]
                held += 250 * len(new)
                ends = np.cumsum([0, *(len(p or b"") // 4 for p in packed)], dtype=np.int32)
                ids = np.frombuffer(b"".join(p or b"" for p in packed), dtype="<i4")
                missing = pa.array([p is None for p in packed], pa.bool_())
                made = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids), mask=missing)
                columns = [*batch.columns[1:], made]
                if restored:
                    same = [
                        None if p is None else pieces.decode(np.frombuffer(p, dtype="<i4")) == t
                        for p, t in zip(packed, batch.column(0).to_pylist(), strict=True)
                    ]
                    columns.append(pa.array(same, pa.bool_()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(text, *[f.name for f in carried]).mapInArrow(encode, schema)


def decode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """The reverse of :func:`encode_texts`: ``docs`` with ``text`` in place of ``piece_ids``."""
    carried = [f for f in docs.schema if f.name.lower() not in ("piece_ids", text.lower())]
    schema = StructType([*carried]).add(text, StringType())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces.load(vocabulary)
        for batch in batches:
            column = batch.column(0)
            ids, ends = column.values.to_numpy(), column.offsets.to_numpy()
            missing = column.is_null().to_pylist()
            spans = zip(missing, ends[:-1], ends[1:], strict=True)
            texts = [None if null else pieces.decode(ids[start:end]) for null, start, end in spans]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=schema.names)

    return docs.select("piece_ids", *[f.name for f in carried]).mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's piece ids, and whether decoding them gives back the very text."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, path, restored="restored").select("doc_id", "piece_ids", "restored")
