"""Token ids of documents in compact binary files, in ascending order of document ids.

Ids are packed by Simple-8b: a 64-bit word holds as many ids as fit side by side,
and its top four bits select how many and how wide. A file is a row of chunks:

    magic, documents n, blocks b, escapes e, words w, part, turn     7 x uint64
    document ids, 1 where there is one                               n x int64, n x uint8
    end of each document, counted in ids                             n x uint64
    first word of each block                                         b x uint64
    escapes: place, id                                               e x uint64, e x uint64
    packed words                                                     w x uint64
    end mark                                                         8 bytes

Every block but a chunk's last holds BLOCK ids and begins with a new word, so blocks
can be read one by one, and all words of one selector are unpacked at once. An id too
wide for a word is an escape: it stands as 0 among the words. ``part`` and ``turn``
order the chunks of all files. Numbers are little-endian.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pedalflow.llm.batches import slices
from pedalflow.llm.tables import written

#: Ids in a word and the bits that each takes, for selectors 1 to 14.
COUNTS = (60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = tuple(60 // c for c in COUNTS)
BLOCK = 1 << 14
#: Ids after which a chunk ends with the document, and chunks in a file.
CHUNK_IDS, PER_FILE = 1 << 20, 32
#: Bytes of text that are encoded together. The more, the fewer words are new among them.
TOGETHER = 8 << 20
MAGIC = int.from_bytes(b"S8BTOKEN", "little")
END = "\r\n.IDS.\r\n"


def _pack_block(ids: np.ndarray) -> np.ndarray:
    n = len(ids)
    place = np.arange(n)
    count, selector = np.ones(n, np.int64), np.full(n, len(COUNTS), np.uint64)
    for s in range(len(COUNTS) - 1, 0, -1):  # wider to narrower: the last that fits holds the most
        wide = ids >> np.uint64(WIDTHS[s - 1]) != 0
        if wide.all():
            break
        ends = np.minimum.accumulate(np.where(wide, place, n + COUNTS[0])[::-1])[::-1]
        fits = ends - place >= np.minimum(COUNTS[s - 1], n - place)
        count[fits], selector[fits] = COUNTS[s - 1], s
    following, at, starts = (place + count).tolist(), 0, []
    while at < n:
        starts.append(at)
        at = following[at]
    starts = np.array(starts)
    padded, chosen = np.append(ids, np.zeros(COUNTS[0], np.uint64)), selector[starts]
    words = chosen << np.uint64(60)
    for s in np.unique(chosen):
        rows, c, width = np.flatnonzero(chosen == s), COUNTS[int(s) - 1], WIDTHS[int(s) - 1]
        shifts = np.arange(c, dtype=np.uint64) * np.uint64(width)
        words[rows] |= np.bitwise_or.reduce(padded[starts[rows][:, None] + np.arange(c)] << shifts, axis=1)
    return words


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, escapes as rows of place and id)."""
    ids = ids.astype(np.uint64)
    wide = np.flatnonzero(ids >> np.uint64(60))
    escapes = np.column_stack([wide.astype(np.uint64), ids[wide]])
    ids[wide] = 0
    blocks = [_pack_block(ids[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]
    firsts = np.cumsum([0, *map(len, blocks)])[:-1] if blocks else []
    return np.concatenate(blocks) if blocks else np.zeros(0, np.uint64), np.array(firsts, np.uint64), escapes


def unpack(words: np.ndarray, firsts: np.ndarray, escapes: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack` was given."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = np.array((0, *COUNTS))[selector]
    ends = np.cumsum(counts)
    firsts = firsts.astype(np.int64)
    block = np.searchsorted(firsts, np.arange(len(words)), "right") - 1
    place = ends - counts - (ends - counts)[firsts][block] + block * BLOCK if len(words) else ends
    out = np.zeros(n + COUNTS[0], np.uint64)
    for s in np.unique(selector)[::-1]:
        rows, c, width = np.flatnonzero(selector == s), COUNTS[s - 1], WIDTHS[s - 1]
        shifts = np.arange(c, dtype=np.uint64) * np.uint64(width)
        values = (words[rows][:, None] >> shifts) & np.uint64((1 << width) - 1)
        to = place[rows][:, None] + np.arange(c)
        held = to < np.minimum((block[rows] + 1) * BLOCK, n)[:, None]  # a block's last word may have room left
        out[to[held]] = values[held]
    out[escapes[:, 0].astype(np.int64)] = escapes[:, 1]
    return out[:n]


def make_chunk(doc_ids: list[int | None], ids: list[np.ndarray], part: int, turn: int) -> bytes:
    """A chunk without its end mark."""
    words, firsts, escapes = pack(np.concatenate(ids))
    head = np.array([MAGIC, len(ids), len(firsts), len(escapes), len(words), part, turn], np.uint64)
    names = np.array([d or 0 for d in doc_ids], np.int64), np.array([d is not None for d in doc_ids], np.uint8)
    ends = np.cumsum([len(i) for i in ids]).astype(np.uint64)
    return b"".join(x.tobytes() for x in (head, *names, ends, firsts, escapes, words))


def read_chunks(data: bytes) -> Iterator[tuple[int, int, list[int | None], np.ndarray, np.ndarray]]:
    """(part, turn, document ids, ends, ids) of each chunk of a file."""
    at = 0

    def take(kind: type, n: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, n, at)
        at += found.nbytes
        return found

    while at < len(data):
        magic, docs, blocks, escapes, words, part, turn = take(np.uint64, 7).tolist()
        if magic != MAGIC:
            raise ValueError(f"no chunk begins at byte {at - 56}")
        names, known, ends = take(np.int64, docs), take(np.uint8, docs), take(np.uint64, docs).astype(np.int64)
        firsts, wide = take(np.uint64, blocks), take(np.uint64, 2 * escapes).reshape(-1, 2)
        ids = unpack(take(np.uint64, words), firsts, wide, int(ends[-1]))
        at += len(END)
        yield part, turn, [d if k else None for d, k in zip(names.tolist(), known, strict=True)], ends, ids


class WordEncoder:
    """Encodes texts word by word, and each distinct word once while it is remembered.

    That gives the same ids for a tokenizer that drops white space, ignores the case
    of A to Z and never joins a letter or digit with a sign behind it. With any other
    tokenizer whole texts are encoded. About ``memo`` to twice as many words are
    remembered, those used last; longer ones than ``longest`` characters never are.
    """

    def __init__(self, tokenizer: str, memo: int = 250_000, longest: int = 40):
        self.tokenizer, self.memo, self.longest = Tokenizer.from_str(tokenizer), memo, longest
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        whole, parts = self._ids(["Ab1, C'd\n(e)", "ab1 , c 'd (e )"])
        self.local = whole == parts
        #: Whether words of the letters a to z reach the model as they are, so that it may be asked directly.
        self.plain = self._model_ids(["ab", "word", "tokenizer"]) == self._ids(["ab", "word", "tokenizer"])
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _model_ids(self, words: list[str]) -> list[bytes]:
        tokenize = self.tokenizer.model.tokenize
        return [array("I", [t.id for t in tokenize(w)]).tobytes() for w in words]

    def _spaced(self, texts: pa.Array) -> pa.Array:
        """The texts in lower case, with spaces between words and signs. Those with a special string stay as they are."""
        special = reduce(pc.or_, (pc.match_substring(texts, s, ignore_case=True) for s in self.special), pa.array([False] * len(texts)))
        spaced = pc.replace_substring(pc.ascii_lower(texts), "\n", " ")
        return pc.if_else(special, texts, pc.replace_substring_regex(spaced, r"([\pL\pN])([!-/:-@\[-`{-~])", r"\1 \2"))

    def _lookup(self, words: list[str]) -> list[bytes]:
        if len(self.recent) > self.memo:
            self.recent, self.earlier = {}, self.recent
        ids = list(map(self.recent.get, words))
        missing = [i for i, own in enumerate(ids) if own is None]
        for i in missing:
            ids[i] = self.earlier.get(words[i])
        new = [i for i in missing if ids[i] is None]
        plain = {i for i in new if self.plain and words[i].isascii() and words[i].isalpha() and words[i].islower()}
        for some, encode in ((list(plain), self._model_ids), ([i for i in new if i not in plain], self._ids)):
            for at in range(0, len(some), 4096):
                turn = some[at : at + 4096]
                for i, own in zip(turn, encode([words[i] for i in turn]), strict=True):
                    ids[i] = own
        self.recent.update((words[i], ids[i]) for i in missing if len(words[i]) <= self.longest)
        return ids

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self.local:
            return [np.frombuffer(ids, np.uint32) for ids in self._ids(texts.to_pylist())]
        parts = pc.split_pattern(self._spaced(texts), " ")
        words = parts.flatten().dictionary_encode()
        ids = self._lookup(words.dictionary.to_pylist())
        ends = np.cumsum([0, *map(len, ids)]) // 4
        known = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.uint32)))
        taken = known.take(words.indices)
        out, behind = taken.values.to_numpy(), taken.offsets.to_numpy()
        cuts = behind[parts.offsets.to_numpy()]
        return [out[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(1)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder for each worker process, whose tasks share what it remembers."""
    return WordEncoder(tokenizer)


def write_token_files(
    docs: DataFrame, path: str, make_encoder: Callable[[], Callable[[pa.Array], list[np.ndarray]]], end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Write the ids of all texts, each with ``end_id`` behind it, below ``path``, which must not exist yet.

    ``make_encoder`` is called once per task and gives a function from an Arrow
    array of texts to their ids. Null texts are empty; a null document id comes
    first. Rows with equal ids are ordered by their texts. One shuffle sorts the
    documents, and a task holds a chunk at a time. Spark's text writer commits the
    files, so a lost task leaves no half file.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    ordered = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie", "text").select("id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, turn = make_encoder(), TaskContext.get().partitionId(), 0
        names, ids, held = [], [], 0

        def chunk() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([make_chunk(names, ids, part, turn)], pa.binary())], names=["chunk"])

        for batch in batches:
            for at, n in slices(batch.column(1), TOGETHER):
                for name, own in zip(batch.column(0).slice(at, n).to_pylist(), encode(batch.column(1).slice(at, n)), strict=True):
                    names.append(name)
                    ids.append(np.append(own, np.uint32(end_id)))
                    held += len(own) + 1
                    if held >= CHUNK_IDS:
                        yield chunk()
                        names, ids, held, turn = [], [], 0, turn + 1
        if names:
            yield chunk()

    # The cast keeps the bytes as they are, whatever their encoding.
    chunks = ordered.mapInArrow(run, "chunk binary").select(F.col("chunk").cast("string").alias("value"))
    chunks.write.option("lineSep", END).option("maxRecordsPerFile", PER_FILE).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files below ``path``.

    ``start`` counts the ids of all documents before it, and ids_crc32 is taken
    over its ids as little-endian unsigned 32-bit integers. Files are read one
    at a time in each task.
    """
    schema = "part long, turn long, doc_id long, before long, n_tokens long, ids_crc32 long, total long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in schema.split(", ")]
        for batch in batches:
            for content in batch.column(0):
                for part, turn, doc_ids, ends, ids in read_chunks(content.as_py()):
                    begins, plain = np.append(0, ends[:-1]), ids.astype("<u4")
                    crcs = [zlib.crc32(plain[a:b]) for a, b in zip(begins, ends, strict=True)]
                    n = len(doc_ids)
                    total = np.zeros(n, np.int64)
                    total[0] = ends[-1]  # of the chunk, at its first document
                    columns = [np.full(n, part), np.full(n, turn), doc_ids, begins, ends - begins, crcs, total]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)
    return _with_starts(written(found, "token-index"))  # else the files would be read for either side of the join


def _with_starts(found: DataFrame) -> DataFrame:
    """Add up the ids before each chunk: within its part, and over all parts, of which there are as many as tasks wrote."""
    chunks = found.where("total > 0").select("part", "turn", "total")
    parts = chunks.groupBy("part").agg(F.sum("total").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    own = Window.partitionBy("part").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select("part", "turn", F.coalesce(F.sum("total").over(own), F.lit(0)).alias("ahead")).join(parts, "part")
    start = (F.col("base") + F.col("ahead") + F.col("before")).alias("start")
    return found.join(chunks, ["part", "turn"]).select("doc_id", start, "n_tokens", "ids_crc32")
