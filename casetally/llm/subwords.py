"""SentencePiece BPE encoding by a table of each prefix's last piece.

In a merge-built encoding, every prefix of a text ends in one certain piece, whatever
follows. An automaton finds the pieces that end at each character, and the right one is
the piece that fits the last piece of the prefix before it: merging the two on their own
never joins them. The table takes time linear in the text, and following the last pieces
backwards gives the encoding.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
_REMEMBERED = 300_000  # words that a worker keeps; it encodes further ones each time
_UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NEVER = float("inf")


class _State(dict):
    """A state of the matching automaton: the longest end of the text so far that begins a piece.

    Following a character for the first time works out the next state and keeps it.
    """

    __slots__ = ("pieces", "states", "text")

    def __init__(self, text: str, states: dict[str, _State], pieces: dict[str, int]):
        self.text, self.states = text, states
        self.pieces = [text[i:] for i in range(len(text)) if text[i:] in pieces]  # that end here, longest first

    def __missing__(self, character: str) -> _State:
        text = self.text + character
        while text not in self.states:
            text = text[1:]
        self[character] = self.states[text]
        return self[character]


class _Remembered(dict):
    """Ids and decoded text of a word with the space before it."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> tuple[str, str]:
        found = self.encode(SPACE + word)
        if len(self) < _REMEMBERED and len(word) < 64:
            self[word] = found
        return found


class Subwords:
    """Encodes and decodes as the model file says, for models without text normalisation.

    No piece may hold a space mark after another character, so words encode alone.
    """

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        self.ids, self.pieces, self.bytes, self.order = {}, {}, {}, {}
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece], self.order[piece] = i, -model.get_score(i)
                self.pieces[i] = piece
        self.unknown = model.unk_id()
        self.of_byte = {i: b for b, i in self.bytes.items()}
        self._left, self._right, self._fits = {}, {}, {}
        whole = {piece: i for piece, i in self.ids.items() if self._learn(piece)}
        states: dict[str, _State] = {}
        for begin in {piece[:n] for piece in whole for n in range(len(piece) + 1)} | {""}:
            states[begin] = _State(begin, states, whole)
        self._start = states[""]
        self._words = _Remembered(self._word)

    def _learn(self, piece: str) -> bool:
        """Keep how a piece grows at either end; False if merging its characters doesn't give it."""
        parts = {}
        whole = self.merged(piece, parts)
        if len(whole) != 1:
            return False
        for kept, side in ((self._left, 0), (self._right, 1)):
            chain, now, until = [], piece, _NEVER
            while True:
                chain.append((now, until))
                if len(now) == 1:
                    break
                until = self.order[now]
                now = parts[now][side]
            kept[piece] = chain[::-1]
        return True

    def merged(self, text: str, parts: dict | None = None) -> list[str]:
        """Merge the characters of a text step by step, best piece first, leftmost among equals."""
        symbols: list[str | None] = list(text)
        after = list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        queue: list[tuple] = []

        def offer(a: int, b: int) -> None:
            if a >= 0 and b < len(symbols) and (both := symbols[a] + symbols[b]) in self.order:
                heapq.heappush(queue, (self.order[both], a, b, both))

        for i in range(len(text) - 1):
            offer(i, i + 1)
        while queue:
            _, a, b, both = heapq.heappop(queue)
            if symbols[a] is None or symbols[b] is None or after[a] != b or symbols[a] + symbols[b] != both:
                continue
            if parts is not None:
                parts[both] = (symbols[a], symbols[b])
            symbols[a], symbols[b] = both, None
            after[a] = after[b]
            if after[b] < len(symbols):
                before[after[b]] = a
            offer(before[a], a)
            offer(a, after[a])
        return [s for s in symbols if s is not None]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters keeps them apart."""
        known = self._fits.get((left, right))
        if known is None:
            known = self._apart(self._right.get(left) or [(left, _NEVER)], self._left.get(right) or [(right, _NEVER)])
            if len(self._fits) < 400_000:
                self._fits[left, right] = known
        return known

    def _apart(self, ends: list[tuple], begins: list[tuple]) -> bool:
        """Follow the pair of symbols at the seam in time; neither may join the other first."""
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], begins[j]
            joined = self.order.get(a + b, _NEVER)
            if joined < a_until and joined <= b_until and joined != _NEVER:
                return False
            if a_until == b_until == _NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def unit(self, text: str) -> list[str]:
        """The pieces of one word with its space marks."""
        if text.startswith(SPACE * 2):  # runs of spaces have merges of equal rank
            return self.merged(text)
        last, state, known = [""], self._start, self._fits
        for end, character in enumerate(text, 1):
            state = state[character]
            for piece in state.pieces:
                before = last[end - len(piece)]
                fits = known.get((before, piece)) if before else True
                if fits or fits is None and self.fits(before, piece):
                    last.append(piece)
                    break
            else:
                last.append(character)  # no piece: encoded as bytes
        out, end = [], len(text)
        while end:
            out.append(last[end])
            end -= len(last[end])
        return out[::-1]

    def _word(self, text: str) -> tuple[str, str]:
        ids: list[int] = []
        for piece in self.unit(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.bytes:
                ids += [self.bytes[b] for b in piece.encode()]
            else:
                ids.append(self.unknown)
        return ",".join(map(str, ids)), self._join(ids)

    def _join(self, ids: list[int]) -> str:
        out, held = [], bytearray()
        for i in [*ids, None]:
            if i in self.of_byte:
                held.append(self.of_byte[i])
                continue
            if held:
                out.append(held.decode(errors="replace"))
                held.clear()
            if i is not None:
                out.append(self.pieces.get(i, " ⁇ "))
        return "".join(out)

    def encode(self, text: str) -> tuple[str, str]:
        """The decimal ids of a text, joined by commas, and the text that they decode to."""
        if not text:
            return "", ""
        words = text.replace(SPACE, " ").split(" ")
        if "" in words:
            found = [self._word(m.group()) for m in _UNIT.finditer(SPACE + SPACE.join(words))]
        else:
            found = map(self._words.__getitem__, words)
        ids, back = zip(*found, strict=True)
        return ",".join(ids), "".join(back).replace(SPACE, " ")[1:]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids."""
        return self._join(ids).replace(SPACE, " ").removeprefix(" ")


@lru_cache(maxsize=1)
def subwords(model_path: str) -> Subwords:
    """The worker's own encoder for a model file."""
    return Subwords(model_path)


def subword_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text, decode it again, and return both as digests.

    Takes doc_id and text of each row (other columns are ignored); null texts are empty.
    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the decoded text in UTF-8), one row per input row.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = subwords(model_path).encode
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for text in batch.column(1):
                ids, back = encode(text.as_py() or "")
                counts.append(ids.count(",") + 1 if ids else 0)
                ids_sha.append(hashlib.sha256(ids.encode()).hexdigest())
                text_sha.append(hashlib.sha256(back.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
