"""Token counts of texts under a byte-pair vocabulary, without making token ids.

A word starts as a list of characters. A heap holds its adjacent pairs that the
vocabulary can merge; the best-ranked pair is merged first, the leftmost among
equals, and a linked list keeps the neighbours. The number of tokens is the
number of symbols at the start less the number of merges.
"""

from __future__ import annotations

import os
import re
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.work import documents, with_computed

SPACE = "▁"
REMEMBERED_WORDS = 400_000
REMEMBERED_LENGTH = 40


class MergeCounter(dict):
    """Token count of each word met so far; a missing word is counted when asked for.

    Only short words are remembered, and all are forgotten once there are
    ``REMEMBERED_WORDS``, so the memory stays bounded.
    """

    def __init__(self, model_file: str):
        super().__init__()
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        pieces = {model.id_to_piece(i): -model.get_score(i) for i in ids}
        self.rank = {p: r for p, r in pieces.items() if len(p) > 1}
        self.single = {p for p in pieces if len(p) == 1}
        # No piece continues after a line feed or has a space mark behind another
        # character, so a text falls apart into words at those places.
        if any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in self.rank):
            raise ValueError("the vocabulary has pieces that reach over word boundaries")
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n").findall

    def __missing__(self, word: str) -> int:
        n = self.symbols(word) - self.merges(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = n
        return n

    def symbols(self, word: str) -> int:
        """Characters, where one that the vocabulary lacks counts as its UTF-8 bytes."""
        if self.single.issuperset(word):
            return len(word)
        return sum(1 if c in self.single else len(c.encode("utf-8", "replace")) for c in word)

    def merges(self, word: str) -> int:
        rank, end = self.rank, len(word)
        part = list(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(rank[pair], i, pair) for i in range(end - 1) if (pair := word[i:i + 2]) in rank]
        heapify(heap)
        merged = 0
        while heap:
            _, i, pair = heappop(heap)
            j = after[i]
            # An entry is stale when either side has been merged since.
            if j >= end or not part[i] or part[i] + part[j] != pair:
                continue
            merged += 1
            part[i], part[j] = pair, ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (right := pair + part[k]) in rank:
                    heappush(heap, (rank[right], i, right))
            if (h := before[i]) >= 0 and (left := part[h] + pair) in rank:
                heappush(heap, (rank[left], h, left))
        return merged

    def count(self, text: str | None) -> int:
        """Tokens of a whole text: spaces become marks and one mark is put in front."""
        if not text:
            return 0
        return sum(map(self.__getitem__, self.words(SPACE + text.replace(" ", SPACE))))


@cache
def _counter(model_file: str) -> MergeCounter:
    """One counter for each Python worker, which remembers words from task to task."""
    return MergeCounter(model_file)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``docs``.

    Whole texts are counted, without begin or end tokens; a null text counts as
    empty and has 0 tokens. ``model_file`` must be readable on every executor.
    """
    def count(batch: pa.RecordBatch) -> list[list]:
        counter, texts = _counter(model_file), batch.column("text").to_pylist()
        n = [counter.count(t) for t in texts]
        return [[len((t or "").encode("utf-8", "replace")) for t in texts], n, [x > limit for x in n]]

    return with_computed(docs.select("doc_id", "text"), ["doc_id"],
                         "n_bytes long, n_tokens long, over_limit boolean", count)


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the 32,000-piece vocabulary in ``$TOKENIZER_DIR``."""
    return count_tokens(documents(spark, data_dir),
                        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
