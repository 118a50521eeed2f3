"""Token ids of whole corpora in grammar-compressed files with random access.

Texts are encoded in ascending order of ``doc_id`` and written in shards.  A shard
is compressed by Re-Pair: pairs of neighbouring ids that occur often are replaced
by new ids, again and again, and the rules are stored with the length of what they
stand for.  It ends when no pair is frequent any more or all symbols of two bytes are
in use.  No pair spans two documents, so any document can be decoded on its own.

The file format is a Parquet table with one row per shard:

=============  ======================================================================
``part``       position of the shard's file in document order
``shard``      position of the shard within its file
``doc_ids``    ids of the documents, ascending
``starts``     where each document's symbols start in ``symbols``; one more at the end
``symbols``    the compressed sequence, little-endian unsigned integers
``width``      bytes per symbol, 2 or 4
``first_rule``  the smallest id that is a rule
``rules``      left and right symbol of each rule, little-endian unsigned 32-bit
``lengths``    number of ids each rule stands for, little-endian unsigned 32-bit
``n_tokens``   ids in the shard
=============  ======================================================================
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from reelhouse.llm.words import slices, split_words
from reelhouse.shipping import ship_with_tasks
from reelhouse.sources.tables import read_table
from reelhouse.storage import scratch_path

ship_with_tasks(__name__)

SHARD_BYTES = 4 << 20  # text per shard, which bounds the memory of a task
SHARDS_PER_TASK = 16  # a task encodes a word once for all its shards
BATCH_BYTES = 1 << 20  # text that a task is sent at once, on average
KNOWN_WORDS = 1 << 20  # encoded words that a task keeps at least before it starts anew
SLOT_BITS = 18  # pairs are counted in 2^18 hashed slots
SYMBOLS = 1 << 16  # ids and rules together: symbols take two bytes
RULES_PER_ROUND = 2000
FEWEST = 8  # occurrences that make a rule worth its space
AT_ONCE = 1 << 20  # words or pairs that are looked at together, which bounds the room for intermediate results


def runs(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The pieces ``flat[start:start + length]`` one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    at = np.arange(total, dtype=np.int32 if max(total, len(flat)) < 1 << 31 else np.int64)
    at += np.repeat((starts - (ends - lengths)).astype(at.dtype), lengths)
    return flat[at]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


# ---------------------------------------------------------------- tokens


class WordEncoder:
    """Encodes distinct words with a tokenizer that drops white space.

    Such a tokenizer treats each word on its own, so a word that occurs a
    thousand times is encoded once, also over several calls.  Words of letters with punctuation behind
    them are encoded in these two parts, as the tokenizer splits them as well;
    all others go through the whole tokenizer one by one.
    """

    LETTERS_THEN_MARKS = r"^(?P<word>\p{L}+)(?P<rest>[!-&(-/:-@\[-`{-~]*)$"
    AT_ONCE = 1000  # letter words in one text for the tokenizer

    def __init__(self, path: str) -> None:
        self.whole = Tokenizer.from_file(path)
        self.letters = Tokenizer(self.whole.model)
        bytes_only = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), bytes_only])
        vocabulary = self.whole.get_vocab()
        if any(f"{byte}</w>" not in vocabulary for byte in pre_tokenizers.ByteLevel.alphabet()):
            raise ValueError(f"{path} does not mark the ends of words")
        self.ends_word = np.zeros(self.whole.get_vocab_size(), bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()
        parts = [self._each(self.whole, [text])[0].tolist() for text in (" Ab  cd,\n", "ab", "cd", ",")]
        if parts[0] != parts[1] + parts[2] + parts[3]:
            raise ValueError(f"{path} does not split texts at white space and punctuation")

    @staticmethod
    def _each(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of each text, flat, and the number of ids of each."""
        ids = []
        for at in range(0, len(texts), 20_000):  # encodings are large, so few are held at a time
            ids += [encoding.ids for encoding in tokenizer.encode_batch_fast(texts[at : at + 20_000], add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths.sum())), lengths

    def _letter_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_each` for words of lower-case letters: many are one text, and tokens that end a word part them."""
        bounds = pa.array(np.append(np.arange(0, len(words), self.AT_ONCE), len(words)), pa.int32())
        ids = self._each(self.letters, pc.binary_join(pa.ListArray.from_arrays(bounds, words), " ").to_pylist())[0]
        return ids, np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)

    def _forget(self) -> None:
        self.known, self.known_ids, self.known_lengths = pa.array([], pa.string()), np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _distinct_letter_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`_letter_words` for distinct words, of which only new ones are encoded."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        at = pc.index_in(words, value_set=self.known)
        new = words.filter(at.is_null())
        ids, lengths = self._letter_words(new)
        places = pc.fill_null(at, 0).to_numpy().astype(np.int64)
        places[at.is_null().to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_arrays([self.known, new])
        self.known_ids, self.known_lengths = np.append(self.known_ids, ids), np.append(self.known_lengths, lengths)
        lengths = self.known_lengths[places]
        return runs(self.known_ids, offsets_of(self.known_lengths)[places], lengths), lengths

    def _plain(self, words: pa.Array) -> pa.Array:
        """The words in the tokenizer's normal form where they have letters and ASCII punctuation only; others stay as they are."""
        lower = pc.ascii_lower(words)
        # Without white space of any kind in them, words can be normalised in one text and split again.
        foreign = pc.and_(pc.invert(pc.string_is_ascii(words)), pc.match_substring_regex(words, r"^[\p{L}\p{M}]+[!-&(-/:-@\[-`{-~]*$"))
        normal = self.whole.normalizer.normalize_str(" ".join(words.filter(foreign).to_pylist())).split(" ")
        return pc.replace_with_mask(lower, foreign, pa.array(normal, pa.string())) if foreign.true_count else lower

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, flat, and the number of ids of each."""
        parts = pc.extract_regex(self._plain(words), self.LETTERS_THEN_MARKS)
        regular = parts.is_valid()
        split = parts.filter(regular)
        letters, marks = (pc.struct_field(split, name).dictionary_encode() for name in ("word", "rest"))
        groups = [
            self._distinct_letter_words(letters.dictionary),
            self._each(self.whole, marks.dictionary.to_pylist()),
            self._each(self.whole, words.filter(pc.invert(regular)).to_pylist()),
        ]
        lengths = np.concatenate([group[1] for group in groups])
        starts = offsets_of(lengths)[:-1]
        # Two pieces per word; an irregular word is one piece and an empty one.
        regular = regular.to_numpy(zero_copy_only=False)
        first_mark, first_other = len(letters.dictionary), len(letters.dictionary) + len(marks.dictionary)
        lengths, starts = np.append(lengths, 0), np.append(starts, 0)
        codes = np.full((len(words), 2), len(lengths) - 1)
        codes[regular, 0], codes[regular, 1] = letters.indices.to_numpy(), marks.indices.to_numpy() + first_mark
        codes[~regular, 0] = np.arange(first_other, len(lengths) - 1)
        return runs(np.concatenate([group[0] for group in groups]), starts[codes.ravel()], lengths[codes.ravel()]), lengths[codes].sum(axis=1)


# ---------------------------------------------------------------- grammar


@dataclass
class Grammar:
    """Rules that replace pairs of symbols; rule ``i`` is symbol ``first + i``."""

    first: int
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)

    def replace_pairs(
        self, symbols: np.ndarray, lengths: np.ndarray, weights: np.ndarray | None, rules: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace frequent neighbours within sequences until none is frequent or there are ``rules`` rules.

        ``weights`` says how often each sequence counts, once without it.  In each round the most
        frequent pairs become rules; where pairs overlap, the more frequent one
        is replaced.
        """
        while len(symbols) > 1 and len(self.left) < rules:
            room = min(rules - len(self.left), RULES_PER_ROUND)
            ends = np.cumsum(lengths)
            inside = np.ones(len(symbols) - 1, bool)
            inside[ends[(ends > 0) & (ends < len(symbols))] - 1] = False
            # Neighbours in different sequences share one more slot, which never counts.
            slots, counts = np.empty(len(symbols) - 1, np.int32), np.zeros((1 << SLOT_BITS) + 1, np.int64)
            weight = None if weights is None else np.repeat(weights, lengths)[:-1]
            pair_of = np.zeros(len(counts), np.uint64)
            parts = [slice(at, min(at + AT_ONCE, len(slots))) for at in range(0, len(slots), AT_ONCE)]
            for part in parts:
                pairs = (symbols[part].astype(np.uint64) << np.uint64(32)) | symbols[part.start + 1 : part.stop + 1]
                own = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
                own = np.where(inside[part], own, 1 << SLOT_BITS)
                slots[part] = own
                counts += np.bincount(own, weights=None if weight is None else weight[part], minlength=len(counts)).astype(np.int64, copy=False)
                pair_of[own] = pairs  # of pairs that share a slot, one is replaced
            counts[-1] = 0
            best = np.flatnonzero(counts >= FEWEST)
            if len(best) > room:
                best = best[np.argpartition(counts[best], -room)[-room:]]
            worth = np.zeros(len(counts), np.int32)
            worth[best] = counts[best]
            frequent = []
            for part in parts:
                at = part.start + np.flatnonzero(worth[slots[part]])
                frequent.append(at[pair_of[slots[at]] == ((symbols[at].astype(np.uint64) << np.uint64(32)) | symbols[at + 1])])
            frequent = np.concatenate(frequent)
            value = np.zeros(len(symbols) + 1, np.int32)
            value[frequent + 1] = worth[slots[frequent]]
            here = value[frequent + 1]
            at = frequent[(here > value[frequent]) & (here >= value[np.minimum(frequent + 2, len(symbols))])]
            if not len(at):
                break
            used, rule = np.unique(slots[at], return_inverse=True)
            symbols = symbols.copy()
            symbols[at] = self.first + len(self.left) + rule
            self.left += (pair_of[used] >> np.uint64(32)).tolist()
            self.right += (pair_of[used] & np.uint64(0xFFFFFFFF)).tolist()
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            owner = np.searchsorted(ends, at, side="right")
            symbols, lengths = symbols[keep], lengths - np.bincount(owner, minlength=len(lengths))
        return symbols, lengths

    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids each rule stands for, flat, and their number."""
        full: list[list[int]] = []
        for pair in zip(self.left, self.right, strict=True):
            full.append([i for s in pair for i in (full[s - self.first] if s >= self.first else (s,))])
        lengths = np.fromiter(map(len, full), np.int64, len(full))
        return np.fromiter(chain.from_iterable(full), np.uint32, int(lengths.sum())), lengths

    def expand(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids that ``symbols`` stand for, and how many each symbol stands for."""
        flat, lengths = self.expansions()
        flat = np.concatenate([np.arange(self.first), flat]).astype(np.uint32)
        lengths = np.concatenate([np.ones(self.first, np.int64), lengths])
        per_symbol = lengths[symbols]
        return runs(flat, offsets_of(lengths)[:-1][symbols], per_symbol), per_symbol


# ---------------------------------------------------------------- shards

SHARD = (
    "part int, shard int, doc_ids array<long>, starts array<long>, symbols binary, width int, "
    "first_rule long, rules binary, lengths binary, n_tokens long"
)


def _word_symbols(encoder: WordEncoder, grammar: Grammar, texts: pa.Array, end_id: int, rules: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols of all texts after replacing pairs within words, the number of symbols of each text, and the number of ids."""
    words, offsets = split_words(texts)
    coded = words.dictionary_encode()
    ids, lengths = encoder.encode(coded.dictionary)
    codes = np.insert(coded.indices.to_numpy(), offsets[1:], len(lengths))  # a word of its own ends each document
    del words, coded
    ids, lengths = np.append(ids, np.uint32(end_id)), np.append(lengths, 1)
    occurrences = np.bincount(codes, minlength=len(lengths))
    n_tokens = int((occurrences * lengths).sum())
    ids, lengths = grammar.replace_pairs(ids, lengths, occurrences, rules)
    per_text = np.diff(offsets_of(lengths[codes])[offsets + np.arange(len(offsets))])
    starts, parts = offsets_of(lengths)[:-1], [codes[at : at + AT_ONCE] for at in range(0, len(codes), AT_ONCE)]
    return np.concatenate([runs(ids, starts[part], lengths[part]) for part in parts]), per_text, n_tokens


def encode_shard(encoder: WordEncoder, doc_ids: pa.Array, texts: pa.Array, end_id: int) -> dict:
    """One shard of the file format from the texts of its documents."""
    grammar = Grammar(encoder.whole.get_vocab_size())
    room = max(SYMBOLS - grammar.first, RULES_PER_ROUND)
    symbols, per_text, n_tokens = _word_symbols(encoder, grammar, texts, end_id, room // 2)  # half of the rules are for pairs within words
    pa.default_memory_pool().release_unused()
    symbols, per_text = grammar.replace_pairs(symbols, per_text, None, room)
    width = 2 if grammar.first + len(grammar.left) <= 1 << 16 else 4
    return {
        "doc_ids": doc_ids.to_pylist(),
        "starts": offsets_of(per_text),
        "symbols": symbols.astype(f"<u{width}").tobytes(),
        "width": width,
        "first_rule": grammar.first,
        "rules": np.column_stack([grammar.left, grammar.right]).astype("<u4").tobytes(),
        "lengths": grammar.expansions()[1].astype("<u4").tobytes(),
        "n_tokens": n_tokens,
    }


def decode_documents(shard: dict, first: int = 0, last: int | None = None) -> list[np.ndarray]:
    """The ids of the documents at positions ``first`` to ``last`` of a shard, reading only their symbols."""
    starts = np.asarray(shard["starts"])[first : None if last is None else last + 1]
    pairs = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2)
    grammar = Grammar(shard["first_rule"], pairs[:, 0].tolist(), pairs[:, 1].tolist())
    count = int(starts[-1] - starts[0])
    symbols = np.frombuffer(shard["symbols"], f"<u{shard['width']}", count, int(starts[0]) * shard["width"])
    ids, per_symbol = grammar.expand(symbols)
    return np.split(ids, offsets_of(per_symbol)[starts[1:-1] - starts[0]])


@contextmanager
def arrow_batches(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send Python at most ``rows`` rows at once in the jobs that run within this block, or fewer if the session says so."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if int(before) <= 0 or int(before) > rows:
        spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1, shard_bytes: int = SHARD_BYTES) -> None:
    """Encode every text, end each document with ``end_id`` and write the shards to a new folder ``path``.

    NULL and empty texts have the end id alone.  Documents with a NULL id come
    first, and repeated rows are written each.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, shard, held, size = WordEncoder(tokenizer), TaskContext.get().partitionId(), 0, [], 0

        def finished() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            held.clear()
            row = encode_shard(encoder, table["doc_id"], pa.concat_arrays(table["text"].chunks), end_id)
            row = {"part": part, "shard": shard} | row
            types = {"part": pa.int32(), "shard": pa.int32(), "width": pa.int32(), "doc_ids": pa.list_(pa.int64()), "starts": pa.list_(pa.int64())}
            return pa.record_batch([pa.array([value], types.get(name)) for name, value in row.items()], names=list(row))

        for piece in (piece for batch in batches for piece in slices(batch, "text", shard_bytes // 4)):
            held.append(piece)
            size += piece.column("text").nbytes
            if size >= shard_bytes:
                yield finished()
                shard, held, size = shard + 1, [], 0
        if held:
            yield finished()

    documents = documents.select(F.col("doc_id").cast("long"), "text")
    rows, size = documents.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    parts = ceil(size / (SHARDS_PER_TASK * shard_bytes)) or 1
    ordered = documents.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    # Batches are built outside the heap, where long texts would take much room.
    with arrow_batches(documents.sparkSession, rows * BATCH_BYTES // max(size, 1) + 1):
        ordered.mapInArrow(encode, SHARD).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document, from its decoded ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pylist()[0]
                documents = decode_documents(shard)
                lengths = np.fromiter(map(len, documents), np.int64, len(documents))
                checks = [zlib.crc32(np.ascontiguousarray(ids, "<u4")) for ids in documents]
                columns = [
                    pa.array(np.full(len(documents), shard["part"], np.int32)),
                    pa.array(np.full(len(documents), shard["shard"], np.int32)),
                    pa.array(shard["doc_ids"], pa.int64()),
                    pa.array(offsets_of(lengths)[:-1]),
                    pa.array(lengths),
                    pa.array(checks, pa.int64()),
                ]
                yield pa.record_batch(columns, names=["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARD).parquet(path)
    order = Window.orderBy("part", "shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("part", "shard", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    decoded = shards.mapInArrow(decode, "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return decoded.join(before, ["part", "shard"]).select(
        "doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32"
    )


def tokenised(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write token files in the shared folder and return what :func:`read_token_files` reads back."""
    path = scratch_path(documents.sparkSession, "tokens")
    write_token_files(documents, path, tokenizer)
    return read_token_files(documents.sparkSession, path)


def document_tokens(spark: SparkSession, root: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token files of all documents, read back; the vocabulary is in ``tokenizer_folder`` or ``$TOKENIZER_DIR``."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return tokenised(read_table(spark, root, "documents"), os.path.join(folder, "word_bpe_49k.json"))
