"""Byte-pair encoding of words through a tokenization automaton.

The merge list is compiled into a deterministic automaton over tokens that accepts
exactly the correct tokenizations. It starts as one state that reads every base
symbol. Each merge ``u v -> uv``, taken in order, adds a gadget: the state behind
``u`` loses its arc ``v``, and every state that could read ``u`` then ``v`` gains an
arc ``uv`` to a fork of the state behind ``v``. A fork keeps only its own lost arcs
and refers to its parent for the rest, so the automaton stays as small as the merge
list. Arcs are therefore not laid out in a table but worked out when first needed. A word
is encoded by the one path that spells it, found by trying longer tokens first and going
back from dead ends; its arc labels are the tokens, and decoding emits the labels of the
given ids.

Words are split and normalised by the tokenizer file's own rules, once per distinct
piece of text between blanks.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tankwatch.llm.frames import add_columns, once_per_worker, read

IDS = T.StructField("ids", T.ArrayType(T.IntegerType(), False))
DECODED = T.StructField("decoded", T.StringType())

WORD_BPE = "word_bpe_49k.json"
WORD_END = "</w>"

NEVER = 1 << 40  # the time of loss of an arc that stays

# Entries kept in memory by a task before it starts its look-up tables afresh.
MEMO_LIMIT, PIECE_LIMIT = 400_000, 350_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class TokenAutomaton:
    """States are tokens ("the last token read was t"); arcs say which token may follow."""

    def __init__(self, tokens: Collection[str], merges: list[tuple[str, str]]):
        self.born: dict[str, int] = {}  # when a merged token's arcs appear
        self.parts: dict[str, tuple[str, str]] = {}  # the two tokens it was merged from
        self.lost: dict[tuple[str, str], int] = {}  # arcs that a state lost itself, and when
        self.memo: dict[tuple[str, str], int] = {}
        for time, (u, v) in enumerate(merges, 1):
            self._add_gadget(u, v, time)
        # Tokens whose parts never meet are never produced.
        self.tokens = {t for t in tokens if self.arises(t)}
        self.longest = max(map(len, tokens), default=1)

    def _add_gadget(self, u: str, v: str, time: int) -> None:
        """Merge ``u v``: no ``v`` behind ``u`` any more, but a token ``uv`` with its own state."""
        merged = u + v
        self.lost[u, v] = time
        self.born[merged], self.parts[merged] = time, (u, v)

    def lost_at(self, state: str, token: str) -> int:
        """When the state behind ``state`` lost its arc ``token``; 0 if it never had one."""
        found = self.memo.get((state, token))
        if found is None:
            if len(self.memo) > MEMO_LIMIT:
                self.memo.clear()
            found = self.memo[state, token] = self._find_lost(state, token)
        return found

    def _find_lost(self, state: str, token: str) -> int:
        forked, born = self.born.get(state, 0), self.born.get(token, 0)
        if born and born >= forked:  # the state was there when the token's arcs appeared
            if self.lost_at(state, self.parts[token][0]) <= born or not self.arises(token):
                return 0
        elif forked:  # the arc came with the fork, unless the parent had lost it before
            inherited = self.lost_at(self.parts[state][1], token)
            if inherited < forked:
                return inherited
        return self.lost.get((state, token), NEVER)

    def arises(self, token: str) -> bool:
        """Whether a token's parts ever met, so that its merge could happen."""
        return token not in self.parts or self.lost_at(*self.parts[token]) == self.born[token]

    def encode(self, word: str) -> list[str]:
        """The tokens of one word: the only path of arcs that spells it.

        Longer tokens are tried first. No two paths reach the same position, so going
        back from a dead end never repeats a step.
        """
        whole = word + WORD_END
        if whole in self.tokens:  # from the start state, the longest token is tried first
            return [whole]
        n, path, begins = len(word), [], []
        tokens, memo, lost_at = self.tokens, self.memo, self.lost_at
        begin, end, before = 0, min(n, self.longest), None
        while begin < n:
            while end > begin:
                token = word[begin:end] if end < n else whole[begin:]
                if token in tokens and (
                    before is None
                    or (memo.get((before, token)) or lost_at(before, token)) == NEVER
                ):
                    path.append(token)
                    begins.append(begin)
                    begin, end, before = end, min(n, end + self.longest), token
                    break
                end -= 1
            else:
                path.pop()
                begin, end = begins.pop(), begin - 1
                before = path[-1] if path else None
        return path


class TextEncoder(dict):
    """Encodes whole texts; as a mapping it holds the packed ids of the pieces met so far."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        rules, model = Tokenizer.from_str(definition), json.loads(definition)
        self.normalize = rules.normalizer.normalize_str if rules.normalizer else str
        self.split_words = rules.pre_tokenizer.pre_tokenize_str
        self.split_plain = regex.compile(find_pattern(model["pre_tokenizer"])).findall
        self.fold_plain = str.lower if self.normalize("A") == "a" else str
        self.ids = model["model"]["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"])
        self.automaton = TokenAutomaton(self.ids, [(u, v) for u, v in merges])
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        longest_first = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.special_split = re.compile(f"({'|'.join(longest_first) or '(?!)'})").split
        self.words: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) > PIECE_LIMIT:
            self.clear()
        packed = b""
        for part in self.special_split(piece) if "<" in piece else (piece,):
            if part in self.special:
                packed += np.int32(self.special[part]).tobytes()
            elif part.isascii() and part.isprintable():
                packed += b"".join(map(self.encode_word, self.split_plain(self.fold_plain(part))))
            else:
                words = self.split_words(self.normalize(part))
                packed += b"".join([self.encode_word(word) for word, _ in words])
        self[piece] = packed
        return packed

    def encode_word(self, word: str) -> bytes:
        packed = self.words.get(word)
        if packed is None:
            if len(self.words) > PIECE_LIMIT:
                self.words.clear()
            ids = map(self.ids.__getitem__, self.automaton.encode(word))
            packed = self.words[word] = array("i", ids).tobytes()
        return packed

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; NULL counts as empty."""
        packed = [
            b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))
            for text in texts.to_pylist()
        ]
        ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
        values = pa.array(np.frombuffer(b"".join(packed), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends), values)


def find_pattern(pre_tokenizer: dict) -> str:
    """The pattern of the words that a tokenizer file's splitting rule keeps."""
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    return next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split")


class TextDecoder:
    """Emits the arc labels of token ids, joined by blanks."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        labels = {i: token for token, i in model["model"]["vocab"].items()}
        labels |= {t["id"]: t["content"] for t in model["added_tokens"]}
        self.labels = pa.array([labels.get(i) for i in range(max(labels) + 1)], pa.string())

    def decode(self, ids: pa.Array) -> pa.Array:
        flat = ids.flatten()
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.labels)))
        labels = self.labels.take(pc.if_else(known, flat, None))
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        if labels.null_count:  # ids without a label emit nothing
            rows = np.repeat(np.arange(len(sizes)), sizes)
            kept = labels.is_valid().to_numpy(zero_copy_only=False)
            sizes, labels = np.bincount(rows[kept], minlength=len(sizes)), labels.drop_null()
        ends = pa.array(np.cumsum([0, *sizes]), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, labels), " ")


def encode_texts(
    documents: DataFrame, definition: str, keep: list[str] | None = None, decoded: bool = False
) -> DataFrame:
    """Add ``ids``, the token ids of each whole ``text``, and ``decoded`` if asked for.

    ``definition`` is the text of a tokenizer file whose rules drop white space between
    words. A NULL or empty text has no ids and decodes to the empty text. Special tokens
    written out in a text are encoded as such. Rows may repeat; an input column named
    like a new one is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast({"definition": definition})

    def start():
        encoder = once_per_worker(shared, "encoder", lambda held: TextEncoder(held["definition"]))
        decoder = once_per_worker(shared, "decoder", lambda held: TextDecoder(held["definition"])) if decoded else None

        def encode(batch: pa.RecordBatch) -> list[pa.Array]:
            ids = encoder.encode(batch.column("text"))
            return [ids, decoder.decode(ids)] if decoder else [ids]

        return encode

    return add_columns(documents, start, [IDS, DECODED][: 1 + decoded], keep, rows=250)


def decode_ids(tokens: DataFrame, definition: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the labels of each row's ``ids`` joined by blanks.

    NULL ids decode to the empty text; ids outside the vocabulary have no label.
    """
    shared = tokens.sparkSession.sparkContext.broadcast({"definition": definition})

    def start():
        decoder = once_per_worker(shared, "decoder", lambda held: TextDecoder(held["definition"]))
        return lambda batch: [decoder.decode(batch.column("ids"))]

    return add_columns(tokens, start, [DECODED], keep, rows=250)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(documents, tokenizer_file(WORD_BPE), keep=["doc_id"], decoded=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
