"""Count tokens for a unigram tokenizer without materializing them.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a text. A Viterbi pass over
the matches tracks only the best score and its token count at each position, so no lattice or
backtracking is needed.

Segmentation follows SentencePiece's unigram encoder. Ties go to the path whose last piece starts
earliest. An out-of-vocabulary character scores ten below the lowest-scoring piece. With byte
fallback, it counts as one token per UTF-8 byte; otherwise, consecutive unknown characters count as
one token. Scores are summed in double precision so a word's count does not depend on its position.
"""

from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from meterflow.llm.batches import (
    Columns,
    WorkerLocal,
    as_list,
    select_id_and_text,
    map_slices,
    lengths_to_offsets,
)
from meterflow.llm.chunks import WORD_DELIMITERS, ChunkCache, RaggedArray, split_chunks

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Token counter using the pieces, scores and normalizer of a serialized SentencePiece model."""

    def __init__(self, model_proto: bytes) -> None:
        model = self._model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(id_).replace(_SPACE_MARK, " "): model.get_score(id_)
            for id_ in ids
            if not any(is_special(id_) for is_special in special_checks)
        }
        self._has_bytes = any(map(model.is_byte, ids))
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        delimiters = bytes(
            byte for byte in WORD_DELIMITERS if self._always_ends_a_token(byte, scores)
        )
        self._cache = ChunkCache(self._count_chunks, delimiters)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        normalized = [
            self._model.normalize(text).replace(_SPACE_MARK, " ")
            for text in as_list(texts)
        ]
        counts, offsets = self._cache.apply(pa.array(normalized, pa.string()))
        return np.diff(lengths_to_offsets(counts)[offsets])

    def _always_ends_a_token(self, byte: int, scores: dict[str, float]) -> bool:
        """Return whether splitting at this byte keeps all pieces and unknown tokens intact."""
        chunks, _ = split_chunks(pa.array(list(scores)), bytes([byte]))
        return len(chunks) == len(scores) and (self._has_bytes or chr(byte) in scores)

    def _count_chunks(self, chunks: list[str]) -> RaggedArray:
        return np.array(list(map(self._viterbi, chunks))), np.arange(len(chunks) + 1)

    def _viterbi(self, text: str) -> int:
        scores, counts = [0.0], [0]
        matches = self._automaton.iter(text)
        match = next(matches, None)
        prev_is_unknown = False
        for position, character in enumerate(text):
            best_score, count, length = -np.inf, 0, 0
            # Matches ending at this position arrive longest first, so ties go to the longest piece.
            while match and match[0] == position:
                length, score = match[1]
                if (score := score + scores[-length]) > best_score:
                    best_score, count = score, counts[-length] + 1
                match = next(matches, None)
            is_unknown = length != 1 and scores[-1] + self._unknown_score > best_score
            if is_unknown:
                n_bytes = len(character.replace(" ", _SPACE_MARK).encode())
                n_tokens = n_bytes if self._has_bytes else int(not prev_is_unknown)
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + n_tokens
            prev_is_unknown = is_unknown
            scores.append(best_score)
            counts.append(count)
        return counts[-1]


def count_tokens(documents_df: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id` and `n_tokens`, the token count of the best segmentation of each full `text`.

    Any SentencePiece model can supply the vocabulary. Counts match the model's own encoder only
    for unigram models, since BPE does not maximize the total score.

    Null or empty text has zero tokens. Each input row produces one output row, including duplicates
    and rows with a null `doc_id`. Other columns are ignored, and no shuffle is required.
    """
    model_proto = Path(model_path).read_bytes()
    counter = WorkerLocal(
        documents_df.sparkSession, lambda: UnigramCounter(model_proto)
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        return [batch["doc_id"], counter.get().count(batch["text"])]

    return map_slices(
        select_id_and_text(documents_df), count_batch, "doc_id long, n_tokens long"
    )
