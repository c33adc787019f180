"""Byte-pair encoding by speculation and verification.

Greedy longest match proposes the tokens of a word. The proposal is the word's true encoding
exactly when no merge could have crossed a border between two neighbouring tokens while they were
being built, and that depends on the two tokens alone. One array operation tests all pairs of all
new words; only the words with a failing pair go through merging step by step.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ehr_harmonize.llm import _text

VOCABULARY = "word_bpe_49k.json"
# Encoded words that a Python worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 800_000
# A failing word of more characters is merged by itself, not in step with the others.
LONG_WORD = 64
_NEVER = np.int64(1) << 40


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, which defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class Merges:
    """The vocabulary's merge rules as arrays, and the three steps over them.

    Words come as one array of symbols (numbers of single characters) with the words' borders.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        suffix = model.get("end_of_word_suffix") or ""
        ids = model["vocab"]
        n = max(ids.values()) + 1
        self.left, self.right = np.full(n, -1), np.full(n, -1)
        self.rank = np.full(n, -1)
        self.rules: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            made, pair = ids[a + b], (ids[a], ids[b])
            if self.rank[made] >= 0 or rank <= max(self.rank[pair[0]], self.rank[pair[1]]):
                raise ValueError("each token must come from one merge, after those of its parts")
            self.left[made], self.right[made] = pair
            self.rank[made] = rank
            self.rules[pair] = rank, made
        keys = np.array([a * n + b for a, b in self.rules], np.int64)
        order = np.argsort(keys)
        ranks, results = np.array(list(self.rules.values())).T
        self.keys = np.append(keys[order], np.iinfo(np.int64).max)
        self.key_ranks, self.key_made = np.append(ranks[order], _NEVER), np.append(results[order], -1)
        self._build_trie(ids, suffix)
        # A token whose own text would be merged otherwise can't stand in a verified proposal.
        made = np.flatnonzero(self.rank >= 0)
        self.sound = np.ones(n, bool)
        self.sound[made] = self.compatible(self.left[made], self.right[made], self.rank[made])
        for t in made[np.argsort(self.rank[made])]:
            self.sound[t] &= self.sound[self.left[t]] and self.sound[self.right[t]]

    def _build_trie(self, ids: dict[str, int], suffix: str) -> None:
        """Tokens by their characters: those inside a word, and those that end one."""
        alphabet = sorted({c for c in ids if len(c) == 1})
        self.symbols = np.full(max(map(ord, alphabet)) + 1, -1)
        self.symbols[[ord(c) for c in alphabet]] = np.arange(len(alphabet))
        self.width = len(alphabet)
        nodes: dict[int, int] = {}
        inner, last = [-1], [-1]
        for name, token in ids.items():
            ends = name.endswith(suffix)
            node = 0
            for c in name[: len(name) - len(suffix)] if ends else name:
                step = node * self.width + int(self.symbols[ord(c)])
                if step not in nodes:
                    nodes[step] = len(inner)
                    inner.append(-1)
                    last.append(-1)
                node = nodes[step]
            if ends:
                last[node] = token
            if not ends or not suffix:
                inner[node] = token
        self.inner, self.last = np.array(inner), np.array(last)
        steps = np.array(sorted(nodes))
        self.steps = np.append(steps, np.iinfo(np.int64).max)
        self.next_node = np.array([*(nodes[s] for s in steps.tolist()), -1])
        self.single_inner = self.inner[self.next_node[np.searchsorted(steps, np.arange(self.width))]]
        self.single_last = self.last[self.next_node[np.searchsorted(steps, np.arange(self.width))]]

    def propose(self, text: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """The longest tokens from left to right, each at the place where it starts, else -1.

        All words advance by one character at a time. The last token of a word must end it.
        """
        out = np.full(len(text), -1)
        start, end = borders[:-1].copy(), borders[1:]
        at, node = start.copy(), np.zeros(len(start), np.int64)
        best, best_end = np.full(len(start), -1), start.copy()
        live = np.flatnonzero(start < end)
        while len(live):
            i = at[live]
            step = node[live] * self.width + text[i]
            found = np.searchsorted(self.steps, step)
            fits = self.steps[found] == step
            walked, to = live[fits], self.next_node[found[fits]]
            node[walked] = to
            at[walked] = i = i[fits] + 1
            token = np.where(i == end[walked], self.last[to], self.inner[to])
            hit = token >= 0
            best[walked[hit]], best_end[walked[hit]] = token[hit], i[hit]
            over = ~fits
            over[fits] = i == end[walked]
            done = live[over]
            out[start[done]] = best[done]
            start[done] = at[done] = best_end[done]
            node[done] = 0
            live = live[(start[live] < end[live])]
        return out

    def compatible(self, a: np.ndarray, b: np.ndarray, until=_NEVER) -> np.ndarray:
        """Whether tokens ``a`` and ``b`` can stand side by side, for whole arrays of pairs.

        Both tokens are taken apart in the reverse order of their making. A rule for the two parts
        that touch at some time, which would have applied before either part was used up, breaks
        the pair. Of equal rules the one further left applies first.
        """
        n = len(self.rank)
        a, b = np.array(a), np.array(b)
        good = np.ones(len(a), bool)
        end_a = np.array(np.broadcast_to(until, a.shape))
        end_b = end_a - (end_a < _NEVER)
        at = np.arange(len(a))
        while len(at):
            x, y = a[at], b[at]
            key = x * n + y
            found = np.searchsorted(self.keys, key)
            rank = np.where(self.keys[found] == key, self.key_ranks[found], _NEVER)
            broken = (rank < end_a[at]) & (rank <= end_b[at]) & (rank < _NEVER)
            good[at[broken]] = False
            born_x, born_y = self.rank[x], self.rank[y]
            go_on = ~broken & ((born_x >= 0) | (born_y >= 0))
            undo_x = go_on & (born_x > born_y)
            undo_y = go_on & ~undo_x
            end_a[at[undo_x]], a[at[undo_x]] = born_x[undo_x], self.right[x[undo_x]]
            end_b[at[undo_y]], b[at[undo_y]] = born_y[undo_y], self.left[y[undo_y]]
            at = at[go_on]
        return good

    def _rule(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of the rule for each pair of tokens."""
        key = a * len(self.rank) + b
        found = np.searchsorted(self.keys, key)
        found[self.keys[found] != key] = len(self.keys) - 1
        return self.key_ranks[found], self.key_made[found]

    def merge(self, text: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The exact encoding: apply the lowest rule first, the leftmost of equals.

        Every round applies one rule in each word that still has one. Returns the tokens and the
        word of each.
        """
        word = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
        tokens = self.single_inner[text]
        tokens[borders[1:] - 1] = self.single_last[text[borders[1:] - 1]]
        ready_tokens, ready_words = [], []
        rank, made = np.full(len(tokens), _NEVER), np.full(len(tokens), -1)
        fresh = np.flatnonzero(word[:-1] == word[1:])
        rank[fresh], made[fresh] = self._rule(tokens[fresh], tokens[fresh + 1])
        while len(tokens):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(tokens)))
            lowest = np.minimum.reduceat(rank, first)
            going = np.repeat(lowest < _NEVER, sizes)
            if not going.all():
                ready_tokens.append(tokens[~going])
                ready_words.append(word[~going])
            here = np.flatnonzero(going & (rank == np.repeat(lowest, sizes)))
            here = here[np.append(True, word[here[1:]] != word[here[:-1]])] if len(here) else here
            tokens[here] = made[here]
            going[here + 1] = False
            place = np.cumsum(going)[here] - 1
            tokens, word, rank, made = tokens[going], word[going], rank[going], made[going]
            rank[place] = _NEVER
            changed = np.concatenate([place, place[place > 0] - 1])
            changed = changed[changed + 1 < len(tokens)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed], made[changed] = self._rule(tokens[changed], tokens[changed + 1])
        tokens, word = np.concatenate([*ready_tokens, []]), np.concatenate([*ready_words, []])
        order = np.argsort(word, kind="stable")
        return tokens[order].astype(np.int64), word[order].astype(np.int64)

    def merge_long(self, text: np.ndarray) -> list[int]:
        """:meth:`merge` for one long word, with the applicable rules in a heap."""
        n = len(text)
        tokens = [*self.single_inner[text[:-1]].tolist(), int(self.single_last[text[-1]])]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rules = self.rules
        heap = [(*rules[p], i, *p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in rules]
        heap = [(rank, i, made, a, b) for rank, made, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, made, a, b = heapq.heappop(heap)
            j = after[i]
            if tokens[i] != a or j >= n or tokens[j] != b:
                continue
            tokens[i], tokens[j] = made, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
            for left, right in ((before[i], i), (i, k)):
                if left >= 0 and right < n and (rule := rules.get((tokens[left], tokens[right]))):
                    heapq.heappush(heap, (rule[0], left, rule[1], tokens[left], tokens[right]))
        return [t for t in tokens if t >= 0]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All words' tokens in one array, and the borders of each word's tokens.

        Propose, verify all neighbouring pairs, then merge the words that have a failing pair.
        """
        borders = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))])
        text = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        proposed = self.propose(text, borders)
        places = np.flatnonzero(proposed >= 0)
        tokens = proposed[places]
        word = np.searchsorted(borders, places, "right") - 1
        failed = np.zeros(len(words), bool)
        failed[word[~self.sound[tokens]]] = True
        inside = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(tokens[inside] * len(self.rank) + tokens[inside + 1],
                                 return_inverse=True)
        fits = self.compatible(pairs // len(self.rank), pairs % len(self.rank))
        failed[word[inside[~fits[which]]]] = True
        if failed.any():
            kept, sizes = ~failed[word], np.diff(borders)
            found = [(tokens[kept], word[kept])]
            for i in np.flatnonzero(failed & (sizes > LONG_WORD)):
                merged = np.array(self.merge_long(text[borders[i]: borders[i + 1]]))
                found.append((merged, np.full(len(merged), i)))
            short = np.flatnonzero(failed & (sizes <= LONG_WORD))
            if len(short):
                merged, of = self.merge(text[np.repeat(failed & (sizes <= LONG_WORD), sizes)],
                                        np.concatenate([[0], np.cumsum(sizes[short])]))
                found.append((merged, short[of]))
            tokens, word = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(word, kind="stable")
            tokens, word = tokens[order], word[order]
        return tokens, np.searchsorted(word, np.arange(len(words) + 1))


class Codec:
    """Encodes and decodes texts with one vocabulary file.

    The file's own normalising and splitting rules are applied by the library that defines them,
    once for each different stretch of text between blanks.
    """

    _open: dict[str, Codec] = {}

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            definition = json.load(f)
        library = Tokenizer.from_file(path)
        self.normalise = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.merges = Merges(definition)
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(
            re.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")")
        names = {v: k for k, v in (definition["model"]["vocab"] | self.special).items()}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.known: dict[str, bytes] = {}

    @classmethod
    def open(cls, path: str) -> Codec:
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _learn(self, stretches: list[str]) -> None:
        """Encode stretches of text that hold no blank or line feed, and remember them."""
        plain = [s for s in stretches if "<|" not in s and len(s.split()) == 1]
        normal = self.normalise(" ".join(plain))
        ends = np.cumsum([len(s) + 1 for s in normal.split(" ")])
        if len(ends) == len(plain) and plain:
            words = self.split(normal)
            tokens, borders = self.merges.encode([w for w, _ in words])
            starts = np.fromiter((at for _, (at, _) in words), np.int64, len(words))
            cuts = 4 * borders[np.searchsorted(starts, np.append(0, ends))]
            packed, cuts = tokens.astype("<u4").tobytes(), cuts.tolist()
            self.known.update(zip(plain, (packed[a:b] for a, b in zip(cuts, cuts[1:]))))
        for stretch in set(stretches).difference(self.known):
            packed = []
            for part in self.special_pattern.split(stretch):
                if part in self.special:
                    packed.append(np.array([self.special[part]], "<u4").tobytes())
                elif part:
                    words = [w for w, _ in self.split(self.normalise(part))]
                    packed.append(self.merges.encode(words)[0].astype("<u4").tobytes())
            self.known[stretch] = b"".join(packed)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as consecutive little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        stretches = [t.replace("\n", " ").split(" ") for t in texts]
        if new := set().union(*stretches).difference(self.known):
            self._learn(list(new))
        find = self.known.__getitem__
        return [b"".join(map(find, s)) for s in stretches]

    def decode(self, ids: bytes) -> str:
        """The tokens' own spellings with blanks between them, special tokens included."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _text_chunks(column: pa.Array, size: int = 1 << 20) -> Iterator[list]:
    """Python values of a column in runs of about ``size`` bytes."""
    chunk, held = [], 0
    for value in column:
        chunk.append(value.as_py())
        held += len(chunk[-1])
        if held >= size:
            yield chunk
            chunk, held = [], 0
    if chunk:
        yield chunk


@_text.plain_names
def encode(documents: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed little-endian unsigned 32-bit integers) and ``n_tokens``.

    A NULL or empty text has no tokens. Every text is encoded whole, rows keep their order and
    other columns are left as they are; columns that have the two new names are replaced.
    ``vocabulary`` is a file that every executor can open.
    """
    kept = documents.drop("token_ids", "n_tokens")
    field = next(f.name for f in kept.schema if f.name.lower() == text.lower())
    schema = T.StructType([*kept.schema.fields, T.StructField("token_ids", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.open(vocabulary)
        for batch in batches:
            at = 0
            for texts in _text_chunks(batch.column(field).fill_null("")):
                rows = batch.slice(at, len(texts))
                at += len(texts)
                ids = pa.array(codec.encode(texts), pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns, ids],
                                                 names=[*rows.schema.names, "token_ids"])

    return kept.mapInArrow(run, schema).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


@_text.plain_names
def decode(encoded: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the text that the packed token ids in ``ids`` stand for (NULL: empty)."""
    kept = encoded.drop("decoded")
    schema = T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.open(vocabulary)
        for batch in batches:
            at = 0
            for packed in _text_chunks(batch.column(ids).fill_null(b"")):
                rows = batch.slice(at, len(packed))
                at += len(packed)
                texts = pa.array([codec.decode(p) for p in packed], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts],
                                                 names=[*rows.schema.names, "decoded"])

    return kept.mapInArrow(run, schema)
