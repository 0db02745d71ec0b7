"""Byte-level BPE by a lazily determinised transducer, and streaming decode.

A ranked merge table turns a piece of text into the token sequence that
repeatedly merging the lowest-ranked pair gives.  Such a sequence is right
exactly when each neighbouring pair of tokens is what merging gives for the
two alone.  That makes encoding a left-to-right job: a nondeterministic
transducer guesses token ends, and a guess survives while its last two tokens
agree.  The guesses still open after some bytes form one deterministic state;
tokens that all of them share are emitted at once, so output lags behind by no
more than the bytes that can still change it.  States and transitions are
built when a text first needs them.
"""

from __future__ import annotations

import base64
import marshal
import os
import re
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventscope.llm.arrow_tasks import kept_model, map_slices
from eventscope.sources.tables import table_path

# Split pattern of the vocabulary: contractions, words, numbers, other signs,
# white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                 r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANKS_FILE = "byte_bpe_50k.tiktoken"
# A space that no visible character follows.
SPACE_RUN = re.compile(r" (?:\s|$)")

# Bounds on a process's memory: the transducer starts afresh at so many states,
# and so many words, the first to occur, keep their ids.
MAX_STATES = 130_000
MAX_WORDS = 400_000
BYTES = [bytes((byte,)) for byte in range(256)]
# Tokens decoded at once.
DECODE_TOKENS = 8192


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Read a rank file: one base64 token and its rank per line."""
    return {base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines.splitlines())}


def packed_state(guesses: tuple) -> bytes:
    """Guesses as bytes that are equal whenever the guesses are.

    Later versions of the format mark objects that occur twice.
    """
    return marshal.dumps(guesses, 2)


class MergeTransducer:
    """Encodes one piece of text at a time under a ranked merge table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        # Maps each prefix to itself, so that guesses share one object.
        prefixes = {token[:n] for token in ranks for n in range(1, len(token))}
        self.prefixes = dict(zip(prefixes, prefixes))
        # Rank of the merge that makes each token; single bytes need none.
        self.made = {token: rank if len(token) > 1 else -1
                     for token, rank in ranks.items()}
        # The two tokens whose merge completes each longer one; a token that
        # merging its own bytes never gives has none.
        self.halves: dict[bytes, list[bytes]] = {}
        for token in ranks:
            parts = self.merge(token, 2) if len(token) > 1 else []
            if len(parts) == 2 and len(self.merge(token)) == 1:
                self.halves[token] = parts
        self.reset()

    def reset(self) -> None:
        # A guess is (bytes since its last token end, last token, tokens not
        # yet emitted); a state is the set of guesses still open.  States are
        # kept as bytes, which take a fraction of the memory of nested tuples.
        start = packed_state(((b"", b"", ()),))
        self.ids = {start: 0}
        self.guesses = [start]
        # 256 * next state by 256 * state + byte, inverted where the move emits
        # tokens, which ``emitted`` holds.
        self.moves: dict[int, int] = {}
        self.emitted: dict[int, tuple[int, ...]] = {}

    def merge(self, piece: bytes, least: int = 1) -> list[bytes]:
        """Merge the lowest-ranked neighbouring pair until none is left, or
        until ``least`` parts are."""
        get, none = self.ranks.get, len(self.ranks)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        pairs = [get(a + b, none) for a, b in zip(parts, parts[1:])]
        while len(parts) > least and (rank := min(pairs)) < none:
            at = pairs.index(rank)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            for i in (at - 1, at):
                if 0 <= i < len(pairs):
                    pairs[i] = get(parts[i] + parts[i + 1], none)
        return parts

    def agree(self, left: bytes, right: bytes) -> bool:
        """Whether merging two neighbouring tokens' bytes gives just them.

        Going back in time, the token that was completed last falls into its
        halves.  At no moment may the two that touch at the border have had a
        merge of their own that came before the next merge of either.
        """
        halves, made, rank_of = self.halves, self.made, self.ranks.get
        if len(right) > 1 and right not in halves:
            return False
        if not left:
            return True
        next_left = next_right = none = len(made)
        while True:
            across = rank_of(left + right, none)
            # of equal ranks the pair further left merges first
            if across < next_left and across <= next_right:
                return False
            made_left, made_right = made[left], made[right]
            if made_left > made_right:
                next_left, left = made_left, halves[left][1]
            elif made_right >= 0:
                next_right, right = made_right, halves[right][0]
            else:
                return True

    def move(self, step: int) -> int:
        """Find the entry of ``moves`` for one byte after one state."""
        state, byte = divmod(step, 256)
        rank_of, prefix_of, sign = self.ranks.get, self.prefixes.get, BYTES[byte]
        ended, after = None, []
        for partial, last, pending in marshal.loads(self.guesses[state]):
            partial += sign
            # only one way to cut the text so far into tokens is right
            if ended is None and (rank := rank_of(partial)) is not None \
                    and self.agree(last, partial):
                ended = b"", partial, pending + (rank,)
            if (prefix := prefix_of(partial)) is not None:
                after.append((prefix, last, pending))
        if ended:
            after.insert(0, ended)
        shared = 0
        for tokens in zip(*[pending for _, _, pending in after]):
            if tokens.count(tokens[0]) < len(after):
                break
            shared += 1
        emitted = after[0][2][:shared]
        if shared:
            after = [(partial, last, pending[shared:])
                     for partial, last, pending in after]
        after = packed_state(tuple(after))
        target = self.ids.get(after)
        if target is None:
            target = self.ids[after] = len(self.guesses)
            self.guesses.append(after)
        target *= 256
        if emitted:
            self.emitted[step] = emitted
            target = ~target
        self.moves[step] = target
        return target

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if len(self.guesses) > MAX_STATES:
            self.reset()
        state, out, next_of = 0, [], self.moves.get
        for byte in piece:
            step = state + byte
            state = next_of(step)
            if state is None:
                state = self.move(step)
            if state < 0:
                out += self.emitted[step]
                state = ~state
        # the guess that ends here comes first
        out += marshal.loads(self.guesses[state // 256])[0][2]
        return out


class WordIds(dict):
    """Token ids per distinct word, a word being text up to the next space.

    The split pattern never lets a piece run on past a single space that a
    visible character follows, so words can be encoded one by one.  Ids are
    packed as 32-bit integers: hundreds of thousands of lists would take more
    memory, and time whenever Python looks for garbage.
    """

    def __init__(self, transducer: MergeTransducer):
        super().__init__()
        self.transducer = transducer
        self.split = regex.compile(SPLIT_PATTERN).findall
        # Pieces of one character, which make up most pieces beside words.
        self.single = {sign: self.piece(sign) for sign in ",."}

    def piece(self, piece: str) -> bytes:
        return array("i", self.transducer.encode(piece.encode())).tobytes()

    def pieces(self, text: str) -> bytes:
        """Encode text piece by piece, whatever it holds."""
        out, single = [], self.single
        for piece in self.split(text):
            if len(piece) == 1:
                if piece not in single:
                    single[piece] = self.piece(piece)
                out.append(single[piece])
            elif piece[0] == " " and piece[1:].isalpha():
                out.append(self[piece[1:]])
            else:
                out.append(self.piece(piece))
        return b"".join(out)

    def __missing__(self, word: str) -> bytes:
        if word.isalpha():
            ids = self.piece(f" {word}")
            if len(self) < MAX_WORDS:
                self[word] = ids
            return ids
        if word and word[-1] in ",." and word[:-1].isalpha():
            return self[word[:-1]] + self.single[word[-1]]
        return self.pieces(" " + word)

    def pack(self, text: str) -> bytes:
        """Token ids of a text as packed 32-bit integers."""
        if SPACE_RUN.search(text):
            return self.pieces(text)
        first, *words = text.split(" ")
        return self.pieces(first) + b"".join(map(self.__getitem__, words))

    def encode(self, text: str) -> list[int]:
        return unpack(self.pack(text))


def unpack(packed: bytes) -> list[int]:
    return np.frombuffer(packed, np.int32).tolist()


def id_lists(packed: list[bytes]) -> pa.ListArray:
    """Packed ids of several texts as one column of lists."""
    ends = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(
        pa.array(ends, pa.int32()),
        pa.array(np.frombuffer(b"".join(packed), np.int32)))


@kept_model
def word_ids(rank_lines: bytes) -> WordIds:
    """The encoder of a rank file, shared by the tasks of one process."""
    return WordIds(MergeTransducer(parse_ranks(rank_lines)))


class Utf8Stream:
    """Turns a stream of byte chunks into text, whatever the chunk ends split.

    The bytes of a character that is still open wait in ``tail`` for the next
    chunk.
    """

    def __init__(self):
        self.tail = b""

    def feed(self, chunk: bytes) -> str:
        data = self.tail + chunk
        cut = len(data) - self._open_bytes(data)
        self.tail = data[cut:]
        return data[:cut].decode("utf-8", "replace")

    def finish(self) -> str:
        rest, self.tail = self.tail, b""
        return rest.decode("utf-8", "replace")

    @staticmethod
    def _open_bytes(data: bytes) -> int:
        """Bytes at the end that begin a character without completing it."""
        for back in range(1, min(3, len(data)) + 1):
            byte = data[-back]
            if byte < 0x80:
                return 0
            if byte >= 0xC0:
                length = 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
                return back if length > back else 0
        return 0


def load_ranks(spark: SparkSession, tokenizer_dir: str | None = None):
    """Broadcast the rank file; its size is that of the vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, ranks) -> DataFrame:
    """Token ids of every text: ``(doc_id, ids array<int>)``, one per row.

    A null or empty text has no ids.  Special-token strings in a text are
    ordinary text.  Other columns of ``docs`` are not read.
    """
    def start():
        words = word_ids(ranks.value)

        def work(doc_ids, texts):
            yield {"doc_id": doc_ids,
                   "ids": id_lists([words.pack(text or "")
                                    for text in texts])}
        return work

    return map_slices(docs.select("doc_id", "text"), start,
                      "doc_id long, ids array<int>", word_ids)


def text_of(ids: list[int], token_of: dict[int, bytes]) -> str:
    """Decode ids some thousand at a time."""
    stream = Utf8Stream()
    parts = [stream.feed(b"".join(map(token_of.__getitem__,
                                      ids[at:at + DECODE_TOKENS])))
             for at in range(0, len(ids), DECODE_TOKENS)]
    return "".join(parts) + stream.finish()


def decode(encoded: DataFrame, ranks) -> DataFrame:
    """Text of every id sequence: ``(doc_id, text)``; null ids give ''."""
    def start():
        token_of = {rank: token
                    for token, rank in parse_ranks(ranks.value).items()}

        def work(doc_ids, id_lists):
            yield {"doc_id": doc_ids,
                   "text": [text_of(ids or [], token_of) for ids in id_lists]}
        return work

    return map_slices(encoded.select("doc_id", "ids"), start,
                      "doc_id long, text string")


def encode_and_decode(docs: DataFrame, ranks) -> DataFrame:
    """``(doc_id, ids, text)``: ids of every text and what they decode to.

    Both happen in one task, so one process holds the vocabulary.
    """
    def start():
        words = word_ids(ranks.value)
        token_of = {rank: token
                    for token, rank in words.transducer.ranks.items()}

        def work(doc_ids, texts):
            packed = [words.pack(text or "") for text in texts]
            yield {"doc_id": doc_ids, "ids": id_lists(packed),
                   "text": [text_of(unpack(p), token_of) for p in packed]}
        return work

    return map_slices(docs.select("doc_id", "text"), start,
                      "doc_id long, ids array<int>, text string", word_ids)


def token_digests(decoded: DataFrame) -> DataFrame:
    """Length and digests of the ids and of the decoded text, per document."""
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256)
        .alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table."""
    ranks = load_ranks(spark)
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return token_digests(encode_and_decode(docs, ranks))
